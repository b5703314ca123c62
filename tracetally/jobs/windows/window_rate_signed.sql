-- Queue growth per second, by region and 7-second window.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM span_records
), extracted AS (
    SELECT
        make_timestamp(event_ms * 1000) AS event_time,
        CASE WHEN json_type(doc, '$.region') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
            THEN doc ->> '$.region' END AS region,
        TRY_CAST(regexp_extract(doc ->> '$.queue.delta', '^[+-]?[0-9]+$') AS BIGINT) AS measure
    FROM parsed
)
SELECT
    time_bucket(INTERVAL 7 SECOND, event_time, TIMESTAMP '1970-01-01') AS window_start,
    region,
    date_trunc('second', min(event_time) + INTERVAL 8 HOUR) AS timestamp,
    (sum(measure) // 7)::BIGINT AS rate
FROM extracted
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
