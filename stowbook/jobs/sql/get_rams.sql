SELECT call_id, q.ram_id, r.ram_id IS NOT NULL AS is_found, company, ram_size
FROM questions q LEFT JOIN rams r ON r.ram_id = q.ram_id
WHERE op = 'get_ram'
