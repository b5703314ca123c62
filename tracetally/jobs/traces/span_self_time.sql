-- Total duration, and the part of it in which no child is open, per service and operation.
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
), clipped AS (
    SELECT
        parent.row_id,
        greatest(child.start_ns, parent.start_ns) AS opens,
        least(child.end_ns, parent.end_ns) AS closes
    FROM timed AS child
    JOIN timed AS parent
        ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
    WHERE child.row_id <> parent.row_id AND opens < closes
), edges AS (
    SELECT row_id, unnest([opens, closes]) AS at_ns, unnest([1, -1]) AS change FROM clipped
), stretches AS (
    SELECT
        row_id,
        sum(change) OVER in_time AS open_children,
        lead(at_ns) OVER in_time - at_ns AS length_ns
    FROM edges
    WINDOW in_time AS (PARTITION BY row_id ORDER BY at_ns)
), covered AS (
    SELECT row_id, sum(length_ns) AS covered_ns FROM stretches WHERE open_children > 0 GROUP BY ALL
)
SELECT
    service,
    coalesce(operation, '') AS operation,
    count(*) AS span_count,
    sum(duration_ns)::BIGINT AS total_ns,
    sum(duration_ns - coalesce(covered_ns, 0))::BIGINT AS self_ns
FROM timed LEFT JOIN covered USING (row_id)
GROUP BY ALL
