-- Calls, errors and durations of distinct spans per service, operation and minute.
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
    make_timestamp(start_ns // 60_000_000_000 * 60_000_000) AS window_start,
    service,
    coalesce(operation, '') AS operation,
    count(*) AS calls,
    count(*) FILTER (status_code = 2) AS errors,
    sum(duration_ns)::BIGINT AS total_ns,
    max(duration_ns) AS max_ns,
    sum(duration_ns) / count(*) / 1e6 AS mean_ms
FROM timed
GROUP BY ALL
