SELECT record_id AS photo_id, label AS description, record_size AS photo_size, seq AS added_seq
FROM (SELECT * FROM valid_inserts UNION ALL BY NAME SELECT * FROM stored_records)
WHERE entity = 'photo'
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq NULLS FIRST) = 1
