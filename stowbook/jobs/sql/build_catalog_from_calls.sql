SELECT entity, record_id, seq, label, record_size, speed, free_space, cost_per_byte
FROM valid_inserts
QUALIFY seq = min(seq) OVER (PARTITION BY entity, record_id)
