-- The errors of each version against those expected from the versions running beside it.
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
), windows AS (
    SELECT
        floor(coalesce(span.start_time_unix_nano, 0) // 1_000_000 / 300_000) AS window_number,
        service,
        environment,
        version,
        count(*) AS spans,
        count(*) FILTER (span.status.code = 2) AS failed
    FROM listed
    WHERE span IS NOT NULL
    GROUP BY ALL
), shared AS (
    SELECT *, sum(spans) OVER peers AS all_spans, sum(failed) OVER peers AS all_failed
    FROM windows
    WINDOW peers AS (PARTITION BY window_number, service, environment)
    QUALIFY count(*) OVER peers > 1
)
SELECT
    service,
    environment,
    version,
    sum(spans)::BIGINT AS span_count,
    sum(failed)::BIGINT AS errors,
    sum(spans * all_failed / all_spans) AS expected_errors,
    (errors - expected_errors) / nullif(sqrt(sum(
        spans * (all_spans - spans) * all_failed * (all_spans - all_failed)
        / (all_spans * all_spans * (all_spans - 1))
    )), 0) AS score,
    coalesce(score > 3 AND errors >= 5, false) AS regressed
FROM shared
GROUP BY service, environment, version
