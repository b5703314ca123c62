-- The JSON record and millisecond event time of each span.
WITH entries AS (
    SELECT
        batch_id,
        unnest(resource_spans) AS entry,
        (generate_subscripts(resource_spans, 1) - 1)::INTEGER AS resource_index
    FROM trace_batches
), scopes AS (
    SELECT
        * EXCLUDE (entry),
        coalesce(list_last([
            coalesce(a.value.string_value, '')
            FOR a IN entry.resource.attributes IF a.key = 'service.name'
        ]), '_unknown') AS service,
        unnest(entry.scope_spans) AS part,
        (generate_subscripts(entry.scope_spans, 1) - 1)::INTEGER AS scope_index
    FROM entries
), listed AS (
    SELECT
        * EXCLUDE (part),
        part.scope.name AS scope_name,
        unnest(part.spans) AS span,
        (generate_subscripts(part.spans, 1) - 1)::INTEGER AS span_index
    FROM scopes
)
SELECT
    batch_id,
    (row_number() OVER in_batch - 1)::INTEGER AS span_index,
    service,
    json_object('service', service, 'count', 2)::VARCHAR AS record,
    coalesce(span.start_time_unix_nano, 0) // 1_000_000 AS event_ms
FROM listed
WHERE span IS NOT NULL
WINDOW in_batch AS (PARTITION BY batch_id ORDER BY resource_index, scope_index, listed.span_index)
