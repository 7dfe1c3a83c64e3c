SELECT seq, op, column_name, bad_value
FROM calls
UNPIVOT (bad_value FOR column_name IN (photo_id, photo_size, disk_id, speed, free_space,
                                       cost_per_byte, ram_id, ram_size))
WHERE bad_value < if(column_name IN ('photo_size', 'free_space'), 0, 1) AND (
    op IN ('add_photo', 'add_disk_and_photo') AND column_name IN ('photo_id', 'photo_size')
    OR op IN ('add_disk', 'add_disk_and_photo')
        AND column_name IN ('disk_id', 'speed', 'free_space', 'cost_per_byte')
    OR op = 'add_ram' AND column_name IN ('ram_id', 'ram_size'))
