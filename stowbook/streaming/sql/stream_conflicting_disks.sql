SELECT disk_id, count(*) AS n_shared_photos
FROM (SELECT disk_id FROM copies QUALIFY count(*) OVER (PARTITION BY photo_id) > 1)
GROUP BY disk_id
