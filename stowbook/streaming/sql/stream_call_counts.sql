SELECT date_trunc('hour', sent_at) AS hour_start, op, count(*) AS n_calls,
       coalesce(sum(photo_size) FILTER (photo_size > 0), 0)::BIGINT AS photo_volume
FROM calls
WHERE sent_at IS NOT NULL
GROUP BY ALL
