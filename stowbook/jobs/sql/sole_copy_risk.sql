WITH spread AS (
    SELECT disk_id, photo_size, count(*) OVER photo = 1 AS is_sole,
           count(DISTINCT company) OVER photo = 1 AS is_one_company
    FROM copies
    WINDOW photo AS (PARTITION BY photo_id)
)
SELECT disk_id, count(photo_size) AS n_photos, count(*) FILTER (is_sole) AS n_sole,
       coalesce(sum(photo_size) FILTER (is_sole), 0)::BIGINT AS sole_size,
       count(*) FILTER (is_one_company) AS n_one_company,
       coalesce(sum(photo_size) FILTER (is_one_company), 0)::BIGINT AS one_company_size
FROM disks LEFT JOIN spread USING (disk_id)
GROUP BY disk_id
