-- Runs of minutes with over three times a service's mean.
WITH per_minute AS (
    SELECT service, date_trunc('minute', ts) AS minute_start, sum(cnt) AS total
    FROM stored_rollups
    GROUP BY ALL
), high AS (
    SELECT *
    FROM per_minute
    QUALIFY total * count(*) OVER (PARTITION BY service)
        > 3 * sum(total) OVER (PARTITION BY service)
), runs AS (
    SELECT *, minute_start - to_minutes(row_number() OVER in_time) AS run
    FROM high
    WINDOW in_time AS (PARTITION BY service ORDER BY minute_start)
)
SELECT
    service,
    min(minute_start) AS episode_start,
    count(*)::INTEGER AS minutes,
    max(total)::BIGINT AS peak,
    sum(total)::BIGINT AS total
FROM runs
GROUP BY service, run
