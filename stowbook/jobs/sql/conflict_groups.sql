WITH RECURSIVE lowest (disk_id, group_id) USING KEY (disk_id) AS (
    SELECT disk_id, disk_id FROM disks
    UNION ALL
    SELECT disk_b, min(changed.group_id)
    FROM lowest changed
    JOIN conflicts ON disk_a = changed.disk_id
    JOIN recurring.lowest known ON known.disk_id = disk_b AND changed.group_id < known.group_id
    GROUP BY disk_b
), sizes AS (
    SELECT group_id, count(DISTINCT disk_id) AS n_disks, count(DISTINCT photo_id) AS n_photos
    FROM lowest LEFT JOIN copies USING (disk_id)
    GROUP BY group_id
)
SELECT disk_id, group_id, n_disks, n_photos FROM lowest JOIN sizes USING (group_id)
