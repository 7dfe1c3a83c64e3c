SELECT a.disk_id, a.n_photos, count(*) AS n_covering, min(disk_b) AS covering_disk_id,
       bool_or(b.n_photos = a.n_photos) AS has_twin
FROM conflicts
JOIN disk_totals a ON a.disk_id = disk_a AND a.n_photos = n_shared
JOIN disk_totals b ON b.disk_id = disk_b
GROUP BY ALL
