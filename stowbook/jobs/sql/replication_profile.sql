WITH per_photo AS (
    SELECT p.photo_size, count(disk_id) AS n_copies, sum(c.photo_size) AS size,
           sum(c.photo_size::BIGINT * cost_per_byte) AS cost
    FROM photos p LEFT JOIN copies c USING (photo_id)
    GROUP BY photo_id, p.photo_size
)
SELECT n_copies, count(*) AS n_photos, sum(photo_size)::BIGINT AS logical_size,
       coalesce(sum(size), 0)::BIGINT AS stored_size, coalesce(sum(cost), 0)::BIGINT AS storage_cost
FROM per_photo
GROUP BY n_copies
