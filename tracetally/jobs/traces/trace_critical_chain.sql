-- From each root, the chain of children that finish last.
WITH RECURSIVE first_copies AS (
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
), last_children AS (
    SELECT *
    FROM timed
    WINDOW siblings AS (PARTITION BY trace_id, parent_span_id ORDER BY end_ns DESC, row_id)
    QUALIFY row_number() OVER siblings = 1
), chains AS (
    SELECT trace_id, span_id, span_id AS root_span_id, 0 AS step, service, duration_ns
    FROM timed
    WHERE parent_span_id IS NULL
    UNION ALL
    SELECT child.trace_id, child.span_id, root_span_id, step + 1, child.service, child.duration_ns
    FROM chains AS parent
    JOIN last_children AS child
        ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
)
SELECT * FROM chains
