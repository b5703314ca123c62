-- The error percentage of server spans over five minutes and over the hour that ends there.
WITH windows AS (
    SELECT
        make_timestamp(start_ns // 300_000_000_000 * 300_000_000) AS window_start,
        coalesce(service, '_unknown') AS service,
        count(*) AS calls,
        count(*) FILTER (status_code = 2) AS errors
    FROM spans
    WHERE start_ns > 0 AND kind = 2
    GROUP BY ALL
), hours AS (
    SELECT
        *,
        (sum(calls) OVER last_hour)::BIGINT AS hour_calls,
        (sum(errors) OVER last_hour)::BIGINT AS hour_errors
    FROM windows
    WINDOW last_hour AS (
        PARTITION BY service ORDER BY window_start RANGE INTERVAL 55 MINUTE PRECEDING
    )
)
SELECT
    *,
    100 * errors / calls AS short_burn,
    100 * hour_errors / hour_calls AS long_burn,
    1000 * errors > 144 * calls AND 1000 * hour_errors > 144 * hour_calls AS alert
FROM hours
