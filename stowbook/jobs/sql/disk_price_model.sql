WITH makers AS (
    SELECT company, avg(ln(speed)) AS mean_x, avg(ln(cost_per_byte)) AS mean_y,
           count(DISTINCT speed) > 1 AS speeds_vary
    FROM disks GROUP BY company
), centred AS (
    SELECT *, if(speeds_vary, ln(speed) - mean_x, 0) AS dx, ln(cost_per_byte) - mean_y AS dy
    FROM disks JOIN makers USING (company)
)
SELECT disk_id, cost_per_byte,
       exp(mean_y + dx * coalesce(sum(dx * dy) OVER () / nullif(sum(dx * dx) OVER (), 0), 0))
           AS expected_cost,
       cost_per_byte / expected_cost AS price_ratio
FROM centred
