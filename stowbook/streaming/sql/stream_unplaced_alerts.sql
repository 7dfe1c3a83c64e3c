SELECT seq, photo_id, deadline
FROM (SELECT *, sent_at + INTERVAL 24 HOURS AS deadline FROM calls) s
WHERE op = 'add_photo' AND photo_id IS NOT NULL
  AND deadline < (SELECT max(sent_at) FROM calls)
  AND NOT EXISTS (SELECT 1 FROM calls r
                  WHERE r.op = 'add_photo_to_disk' AND r.photo_id = s.photo_id
                    AND r.sent_at BETWEEN s.sent_at AND s.deadline)
