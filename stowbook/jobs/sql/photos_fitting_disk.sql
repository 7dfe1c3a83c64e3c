SELECT disk_id, generate_subscripts(ids, 1)::INT AS pos, unnest(ids) AS photo_id FROM fitting_lists
