SELECT c.*, n_shared / (a.n_photos + b.n_photos - n_shared) AS jaccard
FROM conflicts c
JOIN disk_totals a ON a.disk_id = disk_a
JOIN disk_totals b ON b.disk_id = disk_b
WHERE disk_a < disk_b
