-- The three longest distinct spans per service and five minutes.
WITH first_copies AS (
    SELECT * REPLACE (
        coalesce(service, '_unknown') AS service,
        nullif(parent_span_id, '') AS parent_span_id
    )
    FROM spans
    WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY trace_id, span_id)
), timed AS (
    SELECT *, end_ns - start_ns AS duration_ns
    FROM first_copies
    WHERE start_ns > 0 AND start_ns <= end_ns
)
SELECT
    make_timestamp(start_ns // 300_000_000_000 * 300_000_000) AS window_start,
    service,
    (row_number() OVER slowest_first)::INTEGER AS place,
    trace_id,
    span_id,
    duration_ns
FROM timed
WINDOW slowest_first AS (PARTITION BY window_start, service ORDER BY duration_ns DESC, row_id)
QUALIFY place <= 3
