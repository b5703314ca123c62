-- The most spans of a service that were open at one of its starts, per hour.
WITH first_copies AS (
    SELECT * REPLACE (
        coalesce(service, '_unknown') AS service,
        nullif(parent_span_id, '') AS parent_span_id
    )
    FROM spans
    WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY trace_id, span_id)
), edges AS (
    SELECT service, unnest([start_ns, end_ns]) AS at_ns, unnest([1, -1]) AS change
    FROM first_copies
    WHERE start_ns > 0 AND start_ns < end_ns
), swept AS (
    SELECT *, sum(change) OVER (PARTITION BY service ORDER BY at_ns) AS in_flight FROM edges
)
SELECT
    make_timestamp(at_ns // 3_600_000_000_000 * 3_600_000_000) AS window_start,
    service,
    count(*) AS started,
    max(in_flight)::BIGINT AS peak,
    first(at_ns ORDER BY in_flight DESC, at_ns) AS peak_at_ns
FROM swept
WHERE change = 1
GROUP BY ALL
