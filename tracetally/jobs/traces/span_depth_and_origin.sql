-- Depth and topmost ancestor of each span. What no walk from a top reaches hangs on a cycle.
WITH RECURSIVE first_copies AS (
    SELECT * REPLACE (
        coalesce(service, '_unknown') AS service,
        nullif(parent_span_id, '') AS parent_span_id
    )
    FROM spans
    WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY trace_id, span_id)
), walked AS (
    SELECT
        trace_id,
        span_id,
        0 AS depth,
        span_id AS top_span_id,
        service AS top_service,
        parent_span_id IS NULL AS is_rooted
    FROM first_copies AS child
    ANTI JOIN first_copies AS parent
        ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
    UNION ALL
    SELECT child.trace_id, child.span_id, depth + 1, top_span_id, top_service, is_rooted
    FROM walked AS parent
    JOIN first_copies AS child
        ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
)
SELECT
    trace_id,
    span_id,
    CASE is_rooted WHEN true THEN 'rooted' WHEN false THEN 'orphaned' ELSE 'cyclic' END AS state,
    depth,
    top_span_id,
    top_service
FROM first_copies LEFT JOIN walked USING (trace_id, span_id)
