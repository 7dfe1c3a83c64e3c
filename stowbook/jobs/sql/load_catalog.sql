WITH link_rows AS (
    SELECT 'photo_on_disk' AS table_name, photo_id AS record_id, disk_id FROM photo_on_disk
    UNION ALL SELECT 'ram_on_disk', ram_id, disk_id FROM ram_on_disk
), classified AS (
    SELECT r.table_name,
           CASE WHEN r.record_id IS NULL OR r.disk_id IS NULL THEN 'invalid'
                WHEN links.entity IS NULL THEN 'orphan'
                WHEN row_number() OVER (PARTITION BY r) > 1 THEN 'repeated'
                ELSE 'loaded' END AS class
    FROM link_rows r LEFT JOIN links USING (table_name, record_id, disk_id)
    UNION ALL
    SELECT 'photos', if(photo_id > 0 AND description IS NOT NULL AND photo_size >= 0,
                        'loaded', 'invalid')
    FROM photos
    UNION ALL
    SELECT 'disks', if(disk_id > 0 AND company IS NOT NULL AND speed > 0 AND free_space >= 0
                       AND cost_per_byte > 0, 'loaded', 'invalid')
    FROM disks
    UNION ALL
    SELECT 'rams', if(ram_id > 0 AND company IS NOT NULL AND ram_size > 0, 'loaded', 'invalid')
    FROM rams
)
SELECT table_name, count(class) AS rows_read,
       count(*) FILTER (class = 'invalid') AS rows_invalid,
       count(*) FILTER (class = 'orphan') AS rows_orphan,
       count(*) FILTER (class = 'repeated') AS rows_repeated,
       count(*) FILTER (class = 'loaded') AS rows_loaded
FROM unnest(['photos', 'disks', 'rams', 'photo_on_disk', 'ram_on_disk']) AS t (table_name)
LEFT JOIN classified USING (table_name)
GROUP BY table_name
