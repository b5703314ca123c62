-- Each service's span count and rate at four window sizes.
WITH started AS (
    SELECT * REPLACE (coalesce(service, '_unknown') AS service) FROM spans WHERE start_ns > 0
), sized AS (
    SELECT service, start_ns, unnest([5, 60, 3600, 86400]) AS window_seconds FROM started
)
SELECT
    window_seconds,
    make_timestamp(start_ns // 1_000_000_000 // window_seconds * window_seconds * 1_000_000)
        AS window_start,
    service,
    make_timestamp(min(start_ns) // 1_000_000_000 * 1_000_000) + INTERVAL 8 HOUR AS timestamp,
    count(*) AS span_count,
    2 * count(*) // window_seconds AS count
FROM sized
GROUP BY window_seconds, window_start, service
