-- Spans of the nested batches per service and minute.
WITH entries AS (
    SELECT unnest(resource_spans) AS entry FROM trace_batches
), listed AS (
    SELECT
        coalesce(list_last([
            coalesce(a.value.string_value, '')
            FOR a IN entry.resource.attributes IF a.key = 'service.name'
        ]), '_unknown') AS service,
        unnest(flatten([part.spans FOR part IN entry.scope_spans])) AS span
    FROM entries
), timed AS (
    SELECT
        *, make_timestamp(coalesce(span.start_time_unix_nano, 0) // 1_000_000 * 1000) AS event_time
    FROM listed
    WHERE span IS NOT NULL
)
SELECT
    time_bucket(INTERVAL 60 SECOND, event_time, TIMESTAMP '1970-01-01') AS window_start,
    service,
    date_trunc('second', min(event_time) + INTERVAL 8 HOUR) AS timestamp,
    count(*) AS span_count
FROM timed
GROUP BY ALL
