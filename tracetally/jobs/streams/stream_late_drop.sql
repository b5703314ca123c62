-- The closed 5-second windows of four deliveries, without records that came after closing.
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
), deliveries AS (
    SELECT delivery, max(event_time) AS highest FROM used GROUP BY ALL
), timed AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, event_time) + INTERVAL 15 SECOND AS closes_at FROM used
)
SELECT
    date_trunc('second', min(event_time) + INTERVAL 8 HOUR) AS timestamp,
    service,
    sum(measure)::BIGINT AS total
FROM timed
WHERE closes_at <= (SELECT max(event_time) FROM used)
    AND closes_at > ALL (SELECT highest FROM deliveries WHERE deliveries.delivery < timed.delivery)
GROUP BY closes_at, service
