SELECT table_name, record_id, disk_id
FROM links l
WHERE NOT EXISTS (SELECT 1 FROM calls c WHERE op = 'delete_disk' AND c.disk_id = l.disk_id)
  AND NOT EXISTS (SELECT 1 FROM calls WHERE op = 'delete_' || entity
                                        AND if(op = 'delete_photo', photo_id, ram_id) = record_id)
