WITH RECURSIVE reached (disk_id, hops) USING KEY (disk_id) AS (
    (SELECT disk_id, 0 FROM copies GROUP BY disk_id ORDER BY sum(photo_size) DESC, disk_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT disk_b, hops + 1
    FROM reached JOIN conflicts ON disk_a = disk_id
    WHERE disk_b NOT IN (SELECT disk_id FROM recurring.reached)
)
SELECT disk_id, hops FROM disks LEFT JOIN reached USING (disk_id)
