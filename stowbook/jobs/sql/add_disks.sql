WITH judged AS (
    SELECT seq, disk_id,
           CASE WHEN disk_violation IS NOT NULL THEN disk_violation
                WHEN disk_id IN (SELECT disk_id FROM disks)
                     OR seq > min(seq) OVER (PARTITION BY disk_id, disk_violation)
                    THEN 'UNIQUE_VIOLATION' END AS violation
    FROM calls
    WHERE op = 'add_disk'
)
SELECT seq, disk_id, coalesce(status, 'OK') AS status, violation
FROM judged LEFT JOIN statuses USING (violation)
