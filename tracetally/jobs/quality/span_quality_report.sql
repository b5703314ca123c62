-- Rows with each kind of defect, per service.
WITH linked AS (
    SELECT
        *,
        EXISTS (
            SELECT 1 FROM spans AS other
            WHERE other.trace_id = own.trace_id
                AND other.span_id = own.span_id
                AND other.row_id < own.row_id
        ) AS has_earlier_copy,
        EXISTS (
            SELECT 1 FROM spans AS other
            WHERE other.trace_id = own.trace_id AND other.span_id = own.parent_span_id
        ) AS has_parent
    FROM spans AS own
)
SELECT
    coalesce(service, '_unknown') AS service,
    count(*) AS row_count,
    count(*) FILTER (coalesce(start_ns, 0) <= 0) AS no_start,
    count(*) FILTER (start_ns > 0 AND coalesce(end_ns, 0) < start_ns) AS bad_end,
    count(*) FILTER (start_ns > epoch_ns(received_at) + 10_000_000_000) AS clock_ahead,
    count(*) FILTER (trace_id IS NULL OR span_id IS NULL) AS no_id,
    count(*) FILTER (has_earlier_copy) AS repeated,
    count(*) FILTER (trace_id IS NOT NULL AND parent_span_id <> '' AND NOT has_parent) AS orphaned
FROM linked
GROUP BY ALL
