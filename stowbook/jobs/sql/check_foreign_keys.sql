SELECT table_name, entity || '_id' AS column_name, record_id AS missing_id, count(*) AS n_rows
FROM (SELECT 'photo_on_disk' AS table_name, 'photo' AS entity, photo_id AS record_id
      FROM photo_on_disk
      UNION ALL SELECT 'photo_on_disk', 'disk', disk_id FROM photo_on_disk
      UNION ALL SELECT 'ram_on_disk', 'ram', ram_id FROM ram_on_disk
      UNION ALL SELECT 'ram_on_disk', 'disk', disk_id FROM ram_on_disk)
ANTI JOIN stored_records USING (entity, record_id)
WHERE record_id IS NOT NULL
GROUP BY ALL
