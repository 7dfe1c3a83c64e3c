SELECT (row_number() OVER (ORDER BY n_fit DESC, speed DESC, disk_id))::INT AS pos, disk_id, n_fit
FROM fit_counts
QUALIFY pos <= 5
