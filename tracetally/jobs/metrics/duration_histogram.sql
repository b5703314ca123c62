-- Span counts per service, hour and latency bucket.
WITH timed AS (
    SELECT * REPLACE (coalesce(service, '_unknown') AS service), end_ns - start_ns AS duration_ns
    FROM spans
    WHERE start_ns > 0 AND start_ns <= end_ns
), bounded AS (
    SELECT *, [5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000] AS bounds FROM timed
), placed AS (
    SELECT
        *,
        len([bound FOR bound IN bounds IF bound::BIGINT * 1_000_000 < duration_ns]) AS own_bucket,
        unnest(range(12)) AS bucket
    FROM bounded
)
SELECT
    make_timestamp(start_ns // 3_600_000_000_000 * 3_600_000_000) AS window_start,
    service,
    bucket::INTEGER AS bucket,
    bounds[bucket + 1] AS upper_ms,
    count(*) FILTER (own_bucket = bucket) AS span_count,
    count(*) FILTER (own_bucket <= bucket) AS cumulative
FROM placed
GROUP BY ALL
