-- The extremes of the 5-second rates within each closed minute.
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
    SELECT service, make_timestamp(span.start_time_unix_nano // 1_000_000 * 1000) AS event_time
    FROM listed
    WHERE span.start_time_unix_nano > 0
), rates AS (
    SELECT time_bucket(INTERVAL 5 SECOND, event_time) AS rate_start, service, count(*) AS spans
    FROM timed
    GROUP BY ALL
)
SELECT
    date_trunc('minute', rate_start) AS window_start,
    service,
    count(*)::INTEGER AS active_windows,
    max(2 * spans // 5) AS peak_rate,
    min(2 * spans // 5) AS least_rate,
    sum(spans)::BIGINT AS span_count
FROM rates
WHERE window_start + INTERVAL 1 MINUTE <= (SELECT max(event_time) - INTERVAL 10 SECOND FROM timed)
GROUP BY ALL
