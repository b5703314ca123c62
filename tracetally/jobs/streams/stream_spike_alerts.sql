-- The closed minutes with over three times the mean span count of the ten before.
WITH started AS (
    SELECT
        * REPLACE (coalesce(service, '_unknown') AS service),
        make_timestamp(start_ns // 1_000_000 * 1000) AS event_time
    FROM spans
    WHERE start_ns > 0
), per_minute AS (
    SELECT date_trunc('minute', event_time) AS window_start, service, count(*) AS span_count
    FROM started
    GROUP BY ALL
)
SELECT *, coalesce(sum(span_count) OVER history, 0)::BIGINT AS previous_count
FROM per_minute
WHERE window_start + INTERVAL 1 MINUTE <= (SELECT max(event_time) - INTERVAL 10 SECOND FROM started)
WINDOW history AS (
    PARTITION BY service
    ORDER BY window_start
    RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
QUALIFY span_count >= 10 AND 10 * span_count > 3 * previous_count
