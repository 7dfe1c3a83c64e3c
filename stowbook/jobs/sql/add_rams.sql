WITH judged AS (
    SELECT seq, ram_id,
           CASE WHEN ram_violation IS NOT NULL THEN ram_violation
                WHEN ram_id IN (SELECT ram_id FROM rams)
                     OR seq > min(seq) OVER (PARTITION BY ram_id, ram_violation)
                    THEN 'UNIQUE_VIOLATION' END AS violation
    FROM calls
    WHERE op = 'add_ram'
)
SELECT seq, ram_id, coalesce(status, 'OK') AS status, violation
FROM judged LEFT JOIN statuses USING (violation)
