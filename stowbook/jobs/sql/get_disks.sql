SELECT call_id, q.disk_id, d.disk_id IS NOT NULL AS is_found, company, speed, free_space,
       cost_per_byte
FROM questions q LEFT JOIN disks d ON d.disk_id = q.disk_id
WHERE op = 'get_disk'
