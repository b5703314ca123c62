-- Size, errors, completeness, entry service and duration of each trace.
WITH first_copies AS (
    SELECT * REPLACE (
        coalesce(service, '_unknown') AS service,
        nullif(parent_span_id, '') AS parent_span_id
    )
    FROM spans
    WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY trace_id, span_id)
), linked AS (
    SELECT
        child.*,
        parent.span_id IS NOT NULL AS has_parent,
        child.start_ns > 0 AND child.start_ns <= child.end_ns AS is_timed
    FROM first_copies AS child
    LEFT JOIN first_copies AS parent
        ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
)
SELECT
    trace_id,
    count(*) AS span_count,
    count(DISTINCT service) AS services,
    count(*) FILTER (status_code = 2) AS errors,
    count(*) FILTER (parent_span_id IS NULL) AS roots,
    count(*) FILTER (parent_span_id IS NOT NULL AND NOT has_parent) AS orphans,
    arg_min(service, row_id) FILTER (parent_span_id IS NULL) AS root_service,
    min(start_ns) FILTER (is_timed) AS first_start_ns,
    max(end_ns) FILTER (is_timed) - first_start_ns AS duration_ns
FROM linked
GROUP BY trace_id
