WITH judged AS (
    SELECT seq, photo_id,
           CASE WHEN photo_violation IS NOT NULL THEN photo_violation
                WHEN photo_id IN (SELECT photo_id FROM photos)
                     OR seq > min(seq) OVER (PARTITION BY photo_id, photo_violation)
                    THEN 'UNIQUE_VIOLATION' END AS violation
    FROM calls
    WHERE op = 'add_photo'
)
SELECT seq, photo_id, coalesce(status, 'OK') AS status, violation
FROM judged LEFT JOIN statuses USING (violation)
