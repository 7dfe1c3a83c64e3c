-- A lookup sees the first valid insert after the last delete that it has seen.
WITH lookups AS (
    SELECT call_id, photo_id, seen_seq,
           (SELECT max(seq) FROM calls c
            WHERE c.op = 'delete_photo' AND c.photo_id = q.photo_id AND seq <= seen_seq)
               AS deleted_seq
    FROM questions q WHERE op = 'get_photo'
), offers AS (
    SELECT * FROM valid_inserts UNION ALL BY NAME SELECT * FROM stored_records
)
SELECT call_id, photo_id, record_id IS NOT NULL AS is_found, label AS description,
       record_size AS photo_size, seq AS added_seq
FROM lookups
LEFT JOIN offers ON entity = 'photo' AND record_id = photo_id
                AND (seq IS NULL OR seq <= seen_seq) AND (deleted_seq IS NULL OR seq > deleted_seq)
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY seq NULLS FIRST) = 1
