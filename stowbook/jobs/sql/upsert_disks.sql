WITH incoming AS (
    SELECT disk_id, company, speed, free_space, cost_per_byte FROM calls
    WHERE op = 'add_disk' AND disk_violation IS NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY disk_id)
)
SELECT i.*, CASE WHEN d.disk_id IS NULL THEN 'inserted' WHEN i = d THEN 'unchanged'
                 ELSE 'updated' END AS merge_action
FROM incoming i LEFT JOIN disks d ON d.disk_id = i.disk_id
UNION ALL
SELECT *, 'unchanged' FROM disks ANTI JOIN incoming USING (disk_id)
