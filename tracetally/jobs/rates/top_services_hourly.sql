-- The five busiest services of each hour, with their share.
WITH hourly AS (
    SELECT service, date_trunc('hour', ts) AS hour_start, sum(cnt)::BIGINT AS total
    FROM stored_rollups
    GROUP BY ALL
)
SELECT
    hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY total DESC, service))::INTEGER AS place,
    service,
    total,
    total / nullif(sum(total) OVER (PARTITION BY hour_start), 0) AS share
FROM hourly
QUALIFY place <= 5
