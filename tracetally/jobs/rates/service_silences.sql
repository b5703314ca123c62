-- The gaps of over half an hour between a service's rows, and after its last.
WITH seen AS (
    SELECT DISTINCT service, ts FROM stored_rollups WHERE ts >= '1971-01-01'
), gaps AS (
    SELECT service, ts AS last_seen, lead(ts) OVER (PARTITION BY service ORDER BY ts) AS next_seen
    FROM seen
), measured AS (
    SELECT
        *,
        epoch_us(coalesce(next_seen, (SELECT max(ts) FROM seen))) - epoch_us(last_seen) AS silent_us
    FROM gaps
)
SELECT service, last_seen, next_seen, silent_us // 1_000_000 AS silent_seconds
FROM measured
WHERE silent_us > 1_800_000_000
