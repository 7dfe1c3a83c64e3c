WITH screened AS (
    SELECT record_no, entity,
           max(number) FILTER (column_name = 'id_text') AS record_id,
           CASE WHEN entity IS NULL OR entity NOT IN ('photo', 'disk', 'ram')
                     OR bool_or(raw_value IS NOT NULL AND number IS NULL) THEN 'TYPE_VIOLATION'
                WHEN bool_or(number IS NULL OR if(entity = 'photo', description, company) IS NULL)
                    THEN 'NOT_NULL_VIOLATION'
                WHEN bool_or(number < if(column_name = 'free_space_text'
                                         OR entity = 'photo' AND column_name = 'size_text', 0, 1))
                    THEN 'CHECK_VIOLATION' END AS own_violation
    FROM raw_records JOIN uploaded_numbers USING (record_no)
    WHERE column_name = 'id_text' OR (entity = 'disk') <> (column_name = 'size_text')
    GROUP BY record_no, entity
), judged AS (
    SELECT record_no, record_id,
           coalesce(own_violation, if(label IS NOT NULL OR row_number() OVER rivals > 1,
                                      'UNIQUE_VIOLATION', NULL)) AS violation
    FROM screened LEFT JOIN stored_records USING (entity, record_id)
    WINDOW rivals AS (PARTITION BY own_violation, entity, record_id ORDER BY record_no)
)
SELECT record_no, record_id, coalesce(status, 'OK') AS status, violation
FROM judged LEFT JOIN statuses USING (violation)
