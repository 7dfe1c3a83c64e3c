SELECT photo_id, generate_subscripts(ids, 1)::INT AS pos, unnest(ids) AS close_id FROM close_lists
