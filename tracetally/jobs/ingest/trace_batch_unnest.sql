-- One row per span, with its position in the three nested lists.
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
    resource_index,
    scope_index,
    span_index,
    service,
    scope_name,
    span.span_id,
    span.name AS operation,
    coalesce(span.start_time_unix_nano, 0) AS start_ns,
    make_timestamp(start_ns // 1_000_000 * 1000) AS event_time
FROM listed
WHERE span IS NOT NULL
