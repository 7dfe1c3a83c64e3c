WITH costs AS (
    SELECT company, description, sum(photo_size::BIGINT * cost_per_byte)::BIGINT AS total_cost
    FROM copies GROUP BY ALL
)
SELECT company, (row_number() OVER (maker ORDER BY total_cost DESC, description))::INT AS pos,
       description, total_cost, total_cost / nullif(sum(total_cost) OVER maker, 0) AS cost_share
FROM costs
WINDOW maker AS (PARTITION BY company)
QUALIFY pos <= 5
