-- The span count and rate of all services together, per five seconds.
SELECT
    make_timestamp(start_ns // 5_000_000_000 * 5_000_000) AS window_start,
    make_timestamp(min(start_ns) // 1_000_000_000 * 1_000_000) + INTERVAL 8 HOUR AS timestamp,
    count(*) AS span_count,
    2 * count(*) // 5 AS count
FROM spans
WHERE start_ns > 0
GROUP BY ALL
