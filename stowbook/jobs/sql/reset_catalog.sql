WITH filled (table_name, n_columns, n_rows) AS (
    SELECT 'photos', 3, count(*) FROM photos
    UNION ALL SELECT 'disks', 5, count(*) FROM disks
    UNION ALL SELECT 'rams', 3, count(*) FROM rams
    UNION ALL SELECT 'photo_on_disk', 2, count(*) FROM copies
    UNION ALL SELECT 'ram_on_disk', 2, count(*) FROM attachments
)
SELECT stage, table_name,
       NOT (stage = 'all_dropped' OR stage = 'disks_dropped' AND table_name = 'disks')
           AS is_present,
       if(is_present, n_columns, NULL) AS n_columns,
       if(is_present, if(stage IN ('created', 'cleared'), 0, n_rows), NULL) AS n_rows
FROM (SELECT *, unnest(['created', 'filled', 'cleared', 'refilled', 'disks_dropped', 'all_dropped'])
             AS stage
      FROM filled)
