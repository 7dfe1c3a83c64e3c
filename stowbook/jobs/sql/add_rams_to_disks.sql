WITH judged AS (
    SELECT seq, ram_id, disk_id,
           CASE WHEN ram_id IS NULL OR disk_id IS NULL THEN 'NOT_NULL_VIOLATION'
                WHEN ram_id NOT IN (SELECT ram_id FROM rams)
                     OR disk_id NOT IN (SELECT disk_id FROM disks) THEN 'FOREIGN_KEY_VIOLATION'
                WHEN is_own_make IS NOT NULL OR seq > min(seq) OVER (PARTITION BY ram_id, disk_id)
                    THEN 'UNIQUE_VIOLATION' END AS violation
    FROM calls LEFT JOIN attachments USING (ram_id, disk_id)
    WHERE op = 'add_ram_to_disk'
)
SELECT seq, ram_id, disk_id, coalesce(status, 'OK') AS status, violation
FROM judged LEFT JOIN statuses USING (violation)
