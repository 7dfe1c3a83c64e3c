SELECT disk_id, n_photos, stored_size, avg_size, stored_size * cost_per_byte AS storage_cost
FROM disk_totals
WHERE n_photos > 0
