-- Calls from one service to another, per five minutes.
WITH first_copies AS (
    SELECT * REPLACE (
        coalesce(service, '_unknown') AS service,
        nullif(parent_span_id, '') AS parent_span_id
    )
    FROM spans
    WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY trace_id, span_id)
)
SELECT
    make_timestamp(child.start_ns // 300_000_000_000 * 300_000_000) AS window_start,
    parent.service AS caller,
    child.service AS callee,
    count(*) AS calls,
    count(*) FILTER (child.status_code = 2) AS errors,
    max(child.end_ns - child.start_ns) FILTER (child.end_ns >= child.start_ns) AS max_ns
FROM first_copies AS child
JOIN first_copies AS parent
    ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
WHERE child.start_ns > 0 AND parent.service <> child.service
GROUP BY ALL
