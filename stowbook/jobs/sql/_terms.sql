WITH
-- A link is a distinct pair whose two records are stored.
copies AS (
    SELECT * FROM (SELECT DISTINCT photo_id, disk_id FROM photo_on_disk)
    JOIN photos USING (photo_id)
    JOIN disks USING (disk_id)
),
attachments AS (
    SELECT ram_id, disk_id, ram_size, rams.company = disks.company AS is_own_make
    FROM (SELECT DISTINCT ram_id, disk_id FROM ram_on_disk)
    JOIN rams USING (ram_id)
    JOIN disks USING (disk_id)
),
links AS (
    SELECT 'photo_on_disk' AS table_name, 'photo' AS entity, photo_id AS record_id, disk_id
    FROM copies
    UNION ALL SELECT 'ram_on_disk', 'ram', ram_id, disk_id FROM attachments
),
stored_records AS (
    SELECT 'photo' AS entity, photo_id AS record_id, description AS label,
           photo_size AS record_size, NULL AS speed, NULL AS free_space, NULL AS cost_per_byte
    FROM photos
    UNION ALL SELECT 'disk', disk_id, company, NULL, speed, free_space, cost_per_byte FROM disks
    UNION ALL SELECT 'ram', ram_id, company, ram_size, NULL, NULL, NULL FROM rams
),
disk_totals AS (
    SELECT d.*, p.*, r.*
    FROM disks d,
    LATERAL (SELECT count(*) AS n_photos, coalesce(sum(photo_size), 0)::BIGINT AS stored_size,
                    coalesce(avg(photo_size), 0) AS avg_size
             FROM copies c WHERE c.disk_id = d.disk_id) p,
    LATERAL (SELECT coalesce(sum(ram_size), 0)::BIGINT AS total_ram,
                    coalesce(bool_and(is_own_make), true) AS is_exclusive
             FROM attachments a WHERE a.disk_id = d.disk_id) r
),
description_totals AS (
    SELECT description, coalesce(sum(cost), 0)::BIGINT AS total_cost, max(n) AS max_on_one_disk
    FROM (SELECT p.description, count(c.disk_id) AS n,
                 sum(c.photo_size::BIGINT * c.cost_per_byte) AS cost
          FROM photos p LEFT JOIN copies c USING (photo_id)
          GROUP BY p.description, c.disk_id)
    GROUP BY description
),
conflicts AS (
    SELECT a.disk_id AS disk_a, b.disk_id AS disk_b, count(*) AS n_shared,
           sum(a.photo_size)::BIGINT AS shared_size
    FROM copies a JOIN copies b ON a.photo_id = b.photo_id AND a.disk_id <> b.disk_id
    GROUP BY ALL
),
fit_counts AS (
    SELECT disk_id, speed, (SELECT count(*) FROM photos WHERE photo_size <= free_space) AS n_fit
    FROM disks
),
-- The answers to the three list questions, each as an ordered list of photo ids.
fitting_lists AS (
    SELECT disk_id, max(photo_id, 5) AS ids
    FROM disks JOIN photos ON photo_size <= free_space
    GROUP BY disk_id
),
fitting_ram_lists AS (
    SELECT disk_id, min(photo_id, 5) AS ids
    FROM disk_totals JOIN photos ON photo_size <= least(free_space, total_ram)
    GROUP BY disk_id
),
close_lists AS (
    SELECT photo_id, min(close_id, 10) AS ids
    FROM (SELECT a.photo_id, b.photo_id AS close_id
          FROM (SELECT *, count(*) OVER (PARTITION BY photo_id) AS n_disks FROM copies) a
          JOIN copies b ON a.disk_id = b.disk_id AND a.photo_id <> b.photo_id
          GROUP BY a.photo_id, b.photo_id, n_disks
          HAVING 2 * count(*) >= n_disks
          UNION ALL
          SELECT a.photo_id, b.photo_id
          FROM photos a JOIN photos b ON a.photo_id <> b.photo_id
          WHERE a.photo_id NOT IN (SELECT photo_id FROM copies))
    GROUP BY photo_id
),
-- Redelivered calls count once.
calls AS (
    SELECT DISTINCT *,
        CASE WHEN photo_id IS NULL OR description IS NULL OR photo_size IS NULL
                 THEN 'NOT_NULL_VIOLATION'
             WHEN photo_id < 1 OR photo_size < 0 THEN 'CHECK_VIOLATION' END AS photo_violation,
        CASE WHEN disk_id IS NULL OR company IS NULL OR speed IS NULL OR free_space IS NULL
                  OR cost_per_byte IS NULL THEN 'NOT_NULL_VIOLATION'
             WHEN disk_id < 1 OR speed < 1 OR free_space < 0 OR cost_per_byte < 1
                 THEN 'CHECK_VIOLATION' END AS disk_violation,
        CASE WHEN ram_id IS NULL OR company IS NULL OR ram_size IS NULL THEN 'NOT_NULL_VIOLATION'
             WHEN ram_id < 1 OR ram_size < 1 THEN 'CHECK_VIOLATION' END AS ram_violation
    FROM write_calls
),
questions AS (SELECT DISTINCT * FROM read_calls),
valid_inserts AS (
    SELECT seq, 'photo' AS entity, photo_id AS record_id, description AS label,
           photo_size AS record_size, NULL AS speed, NULL AS free_space, NULL AS cost_per_byte
    FROM calls WHERE op = 'add_photo' AND photo_violation IS NULL
    UNION ALL
    SELECT seq, 'disk', disk_id, company, NULL, speed, free_space, cost_per_byte
    FROM calls WHERE op = 'add_disk' AND disk_violation IS NULL
    UNION ALL
    SELECT seq, 'ram', ram_id, company, ram_size, NULL, NULL, NULL
    FROM calls WHERE op = 'add_ram' AND ram_violation IS NULL
),
statuses (violation, status) AS (
    VALUES ('TYPE_VIOLATION', 'BAD_PARAMS'), ('NOT_NULL_VIOLATION', 'BAD_PARAMS'),
           ('CHECK_VIOLATION', 'BAD_PARAMS'), ('FOREIGN_KEY_VIOLATION', 'NOT_EXISTS'),
           ('UNIQUE_VIOLATION', 'ALREADY_EXISTS')
),
uploaded_numbers AS (
    SELECT record_no, column_name, raw_value,
           regexp_full_match(raw_value, ' *[+-]?[0-9]+ *') AS is_well_formed,
           CASE WHEN NOT is_well_formed THEN NULL
                WHEN column_name = 'id_text' THEN try_cast(raw_value AS BIGINT)
                ELSE try_cast(raw_value AS INT) END AS number
    FROM raw_records
    UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (id_text, size_text, speed_text, free_space_text, cost_text)
    )
),
judged_id_changes AS (
    WITH asked AS (
        SELECT change_no, entity,
               CASE entity WHEN 'photo' THEN old_photo_id WHEN 'disk' THEN old_disk_id
                           WHEN 'ram' THEN old_ram_id END AS old_id,
               CASE entity WHEN 'photo' THEN new_photo_id WHEN 'disk' THEN new_disk_id
                           WHEN 'ram' THEN new_ram_id END AS new_id
        FROM id_changes
    ), screened AS (
        SELECT a.*, CASE WHEN new_id IS NULL OR new_id < 1 THEN 'BAD_PARAMS'
                         WHEN o.record_id IS NULL THEN 'NOT_EXISTS'
                         WHEN n.record_id IS NOT NULL THEN 'ALREADY_EXISTS' END AS status
        FROM asked a
        LEFT JOIN stored_records o ON o.entity = a.entity AND o.record_id = old_id
        LEFT JOIN stored_records n ON n.entity = a.entity AND n.record_id = new_id
    ), per_old_id AS (
        SELECT * REPLACE (coalesce(status, if(row_number() OVER rivals > 1, 'NOT_EXISTS', NULL))
                          AS status)
        FROM screened
        WINDOW rivals AS (PARTITION BY status, entity, old_id ORDER BY change_no)
    )
    SELECT * REPLACE (coalesce(status, if(row_number() OVER rivals > 1, 'ALREADY_EXISTS', 'OK'))
                      AS status)
    FROM per_old_id
    WINDOW rivals AS (PARTITION BY status, entity, new_id ORDER BY change_no)
)
