-- Record weight per service and minute, and how many deliveries added to it.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM span_records
), extracted AS (
    SELECT
        (received_at >= '2025-03-12 15:30')::INTEGER
            + (received_at >= '2025-03-12 16:00')::INTEGER
            + (received_at >= '2025-03-12 16:30')::INTEGER AS delivery,
        make_timestamp(event_ms * 1000) AS event_time,
        CASE WHEN json_type(doc, '$.service') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
            THEN doc ->> '$.service' END AS service,
        TRY_CAST(regexp_extract(doc ->> '$.count', '^[+-]?[0-9]+$') AS BIGINT) AS measure
    FROM parsed
    WHERE event_ms > 0
), used AS (
    SELECT * FROM extracted WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    date_trunc('minute', event_time) AS window_start,
    service,
    date_trunc('second', min(event_time) + INTERVAL 8 HOUR) AS timestamp,
    sum(measure)::BIGINT AS total,
    count(DISTINCT delivery)::INTEGER AS deliveries
FROM used
GROUP BY ALL
