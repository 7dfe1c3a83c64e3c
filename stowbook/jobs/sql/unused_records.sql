SELECT 'photo' AS entity, photo_id AS record_id, photo_size AS amount
FROM photos ANTI JOIN copies USING (photo_id)
UNION ALL SELECT 'ram', ram_id, ram_size FROM rams ANTI JOIN attachments USING (ram_id)
UNION ALL SELECT 'disk', disk_id, free_space FROM disks ANTI JOIN copies USING (disk_id)
