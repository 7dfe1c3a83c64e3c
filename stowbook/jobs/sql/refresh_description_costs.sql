WITH fates AS (
    SELECT photo_id, photo_size::BIGINT * cost_per_byte AS cost,
           EXISTS (SELECT 1 FROM calls c WHERE op = 'delete_photo' AND c.photo_id = l.photo_id)
           OR EXISTS (SELECT 1 FROM calls c WHERE op = 'delete_disk' AND c.disk_id = l.disk_id)
           OR EXISTS (SELECT 1 FROM calls c WHERE op = 'remove_photo_from_disk'
                      AND c.photo_id = l.photo_id AND c.disk_id = l.disk_id) AS is_lost
    FROM copies l
)
SELECT description, coalesce(sum(cost), 0)::BIGINT AS cost_before,
       count(*) FILTER (is_lost) AS copies_lost,
       coalesce(sum(cost) FILTER (NOT is_lost), 0)::BIGINT AS cost_after
FROM photos LEFT JOIN fates USING (photo_id)
GROUP BY description
