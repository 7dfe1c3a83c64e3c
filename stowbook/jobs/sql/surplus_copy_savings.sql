SELECT photo_id, disk_id,
       first(disk_id) OVER (PARTITION BY photo_id ORDER BY cost_per_byte, disk_id) AS kept_disk_id,
       photo_size AS freed_space, photo_size::BIGINT * cost_per_byte AS saved_cost
FROM copies
QUALIFY disk_id <> kept_disk_id
