-- Hourly sums of the events' JSON measure, per event type.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(props) THEN props::JSON END AS doc FROM events
), extracted AS (
    SELECT
        make_timestamp(epoch_us(ts) // 1000 * 1000) AS event_time,
        coalesce(event_type, '_unknown') AS service,
        TRY_CAST(regexp_extract(doc ->> '$.k', '^[+-]?[0-9]+$') AS BIGINT) AS measure
    FROM parsed
)
SELECT
    date_trunc('hour', event_time) AS window_start,
    service,
    date_trunc('second', min(event_time) + INTERVAL 8 HOUR) AS timestamp,
    sum(measure)::BIGINT AS total
FROM extracted
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
