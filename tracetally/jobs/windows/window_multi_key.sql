-- Record weight per service, region and hour.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM span_records
), extracted AS (
    SELECT
        make_timestamp(event_ms * 1000) AS event_time,
        CASE WHEN json_type(doc, '$.service') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
            THEN doc ->> '$.service' END AS service,
        CASE WHEN json_type(doc, '$.region') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
            THEN doc ->> '$.region' END AS region,
        TRY_CAST(regexp_extract(doc ->> '$.count', '^[+-]?[0-9]+$') AS BIGINT) AS measure
    FROM parsed
)
SELECT
    time_bucket(INTERVAL 3600 SECOND, event_time, TIMESTAMP '1970-01-01') AS window_start,
    service,
    region,
    date_trunc('second', min(event_time) + INTERVAL 8 HOUR) AS timestamp,
    sum(measure)::BIGINT AS total
FROM extracted
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
