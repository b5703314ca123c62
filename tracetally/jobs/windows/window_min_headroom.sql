-- The fewest free queue slots per service and five minutes.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM span_records
), extracted AS (
    SELECT
        make_timestamp(event_ms * 1000) AS event_time,
        CASE WHEN json_type(doc, '$.service') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
            THEN doc ->> '$.service' END AS service,
        TRY_CAST(regexp_extract(doc ->> '$.queue.free', '^[+-]?[0-9]+$') AS BIGINT) AS measure
    FROM parsed
)
SELECT
    time_bucket(INTERVAL 300 SECOND, event_time, TIMESTAMP '1970-01-01') AS window_start,
    service,
    date_trunc('second', min(event_time) + INTERVAL 8 HOUR) AS timestamp,
    min(measure) AS min_free
FROM extracted
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
