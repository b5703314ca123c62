-- Spans and errors per service, environment, version and five minutes.
WITH entries AS (
    SELECT unnest(resource_spans) AS entry FROM trace_batches
), listed AS (
    SELECT
        coalesce(list_last([
            coalesce(a.value.string_value, '')
            FOR a IN entry.resource.attributes IF a.key = 'service.name'
        ]), '_unknown') AS service,
        coalesce(list_last([
            coalesce(a.value.string_value, '')
            FOR a IN entry.resource.attributes IF a.key = 'deployment.environment'
        ]), '_unknown') AS environment,
        coalesce(list_last([
            coalesce(a.value.string_value, '')
            FOR a IN entry.resource.attributes IF a.key = 'service.version'
        ]), '_unknown') AS version,
        unnest(flatten([part.spans FOR part IN entry.scope_spans])) AS span
    FROM entries
), timed AS (
    SELECT
        *, make_timestamp(coalesce(span.start_time_unix_nano, 0) // 1_000_000 * 1000) AS event_time
    FROM listed
    WHERE span IS NOT NULL
)
SELECT
    time_bucket(INTERVAL 300 SECOND, event_time, TIMESTAMP '1970-01-01') AS window_start,
    service,
    environment,
    version,
    count(*) AS span_count,
    count(*) FILTER (span.status.code = 2) AS errors
FROM timed
GROUP BY ALL
