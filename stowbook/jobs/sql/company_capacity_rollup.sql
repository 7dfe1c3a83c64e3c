SELECT CASE grouping(company, speed) WHEN 0 THEN 'speed' WHEN 1 THEN 'company' ELSE 'total' END
           AS grain,
       company, speed, count(*) AS n_disks,
       coalesce(sum(d.free_space), 0)::BIGINT AS free_space,
       coalesce(sum(n_photos), 0)::BIGINT AS n_copies,
       coalesce(sum(d.stored_size), 0)::BIGINT AS stored_size,
       coalesce(sum(d.stored_size * cost_per_byte), 0)::BIGINT AS storage_cost,
       coalesce(sum(d.total_ram), 0)::BIGINT AS total_ram
FROM disk_totals d
GROUP BY ROLLUP (company, speed)
