SELECT company, disk_id, photo_id, description, photo_size,
       photo_size::BIGINT * cost_per_byte AS copy_cost
FROM copies
