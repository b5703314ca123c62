-- The twelve latest windows of each service.
WITH windows AS (
    SELECT
        service,
        time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
        min(ts) AS first_seen,
        sum(cnt)::BIGINT AS rate
    FROM stored_rollups
    GROUP BY ALL
)
SELECT
    service,
    (row_number() OVER (PARTITION BY service ORDER BY window_start DESC))::INTEGER AS recency,
    window_start,
    first_seen,
    rate
FROM windows
QUALIFY recency <= 12
