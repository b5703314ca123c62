-- Chains of failed spans, counted by the services at their two ends.
WITH RECURSIVE first_copies AS (
    SELECT * REPLACE (
        coalesce(service, '_unknown') AS service,
        nullif(parent_span_id, '') AS parent_span_id
    )
    FROM spans
    WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY trace_id, span_id)
), failed AS (
    SELECT * FROM first_copies WHERE status_code = 2
), walked AS (
    SELECT
        trace_id,
        span_id,
        0 AS depth,
        span_id AS top_span_id,
        service AS top_service,
        parent_span_id IS NULL AS is_rooted
    FROM failed AS child
    ANTI JOIN failed AS parent
        ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
    UNION ALL
    SELECT child.trace_id, child.span_id, depth + 1, top_span_id, top_service, is_rooted
    FROM walked AS parent
    JOIN failed AS child
        ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
), lowest AS (
    SELECT *
    FROM failed AS parent
    ANTI JOIN failed AS child
        ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
)
SELECT
    service AS origin_service,
    top_service AS surface_service,
    count(*) AS origins,
    count(*) FILTER (is_rooted) AS reached_root,
    max(depth) AS max_steps
FROM lowest JOIN walked USING (trace_id, span_id)
GROUP BY ALL
