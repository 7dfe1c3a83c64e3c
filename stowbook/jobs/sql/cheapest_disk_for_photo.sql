WITH best AS (
    SELECT photo_id, min({price: cost_per_byte, id: disk_id}) AS offer
    FROM photos JOIN disks ON free_space >= photo_size ANTI JOIN copies USING (photo_id, disk_id)
    GROUP BY photo_id
)
SELECT photo_id, offer.id AS disk_id, photo_size::BIGINT * offer.price AS added_cost
FROM photos LEFT JOIN best USING (photo_id)
