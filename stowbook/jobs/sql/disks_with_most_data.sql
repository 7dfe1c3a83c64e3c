SELECT (row_number() OVER (ORDER BY stored_size DESC, disk_id))::INT AS pos, disk_id,
       stored_size AS total_size
FROM disk_totals
WHERE n_photos > 0
QUALIFY pos <= 5
