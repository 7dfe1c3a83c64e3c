WITH hits AS (
    SELECT photo_id, min(seq) AS seq FROM calls SEMI JOIN photos USING (photo_id)
    WHERE op = 'delete_photo' GROUP BY photo_id
)
SELECT c.seq, c.photo_id, if(h.seq IS NULL, 'NOT_EXISTS', 'OK') AS status,
       count(l.disk_id) AS copies_removed, coalesce(sum(l.photo_size), 0)::BIGINT AS space_returned
FROM calls c LEFT JOIN hits h ON h.seq = c.seq LEFT JOIN copies l ON l.photo_id = h.photo_id
WHERE op = 'delete_photo'
GROUP BY ALL
