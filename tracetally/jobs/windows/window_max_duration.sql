-- The longest duration per service and five minutes.
WITH timed AS (
    SELECT * REPLACE (coalesce(service, '_unknown') AS service), end_ns - start_ns AS duration_ns
    FROM spans
    WHERE start_ns > 0 AND start_ns <= end_ns
)
SELECT
    make_timestamp(start_ns // 300_000_000_000 * 300_000_000) AS window_start,
    service,
    make_timestamp(min(start_ns) // 1_000_000_000 * 1_000_000) + INTERVAL 8 HOUR AS timestamp,
    max(duration_ns) AS max_duration_ns
FROM timed
GROUP BY ALL
