-- The service name of each resource, and how it came about.
WITH entries AS (
    SELECT
        batch_id,
        unnest(resource_spans) AS entry,
        (generate_subscripts(resource_spans, 1) - 1)::INTEGER AS resource_index
    FROM trace_batches
), searched AS (
    SELECT *, coalesce(
        [a.value.string_value FOR a IN entry.resource.attributes IF a.key = 'service.name'], []
    ) AS found
    FROM entries
    WHERE entry IS NOT NULL
)
SELECT
    batch_id,
    resource_index,
    CASE WHEN len(found) = 0 THEN '_unknown' ELSE coalesce(found[-1], '') END AS service,
    CASE WHEN len(found) = 0 THEN 'absent' WHEN found[-1] IS NULL THEN 'not_string' ELSE 'named' END
        AS outcome,
    len(found)::INTEGER AS matches,
    coalesce(list_count(flatten([part.spans FOR part IN entry.scope_spans])), 0) AS span_count
FROM searched
