-- Children and their parents in other services that start within a minute of each other.
WITH started AS (
    SELECT * REPLACE (coalesce(service, '_unknown') AS service) FROM spans WHERE start_ns > 0
)
SELECT DISTINCT
    child.trace_id,
    child.span_id,
    child.parent_span_id,
    parent.service AS caller,
    child.service AS callee,
    child.start_ns - parent.start_ns AS offset_ns
FROM started AS child
JOIN started AS parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
WHERE child.span_id IS NOT NULL
    AND child.parent_span_id <> ''
    AND caller <> callee
    AND abs(child.start_ns // 1_000_000 - parent.start_ns // 1_000_000) <= 60_000
