WITH cells AS (
    SELECT seq, op, column_name, is_null
    FROM (SELECT DISTINCT seq, op, COLUMNS(* EXCLUDE (seq, op, sent_at)) IS NULL FROM write_calls)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (seq, op))))
)
SELECT seq, op, column_name
FROM cells
WHERE is_null AND (
    op IN ('add_photo', 'add_disk_and_photo')
        AND column_name IN ('photo_id', 'description', 'photo_size')
    OR op IN ('add_disk', 'add_disk_and_photo')
        AND column_name IN ('disk_id', 'company', 'speed', 'free_space', 'cost_per_byte')
    OR op = 'add_ram' AND column_name IN ('ram_id', 'company', 'ram_size'))
