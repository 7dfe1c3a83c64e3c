SELECT entity, record_id, bool_or(seq IS NULL) AS is_stored, count(seq) AS n_calls,
       if(is_stored, NULL, min(seq)) AS winner_seq,
       count(DISTINCT (label, record_size, speed, free_space, cost_per_byte)) AS n_versions
FROM (SELECT * FROM valid_inserts UNION ALL BY NAME SELECT * FROM stored_records)
GROUP BY entity, record_id
HAVING count(*) > 1
