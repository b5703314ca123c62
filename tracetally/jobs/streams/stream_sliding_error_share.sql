-- Error shares of the closed five-minute windows, one of which starts every minute.
WITH started AS (
    SELECT
        * REPLACE (coalesce(service, '_unknown') AS service),
        make_timestamp(start_ns // 1_000_000 * 1000) AS event_time
    FROM spans
    WHERE start_ns > 0
), slid AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM started
)
SELECT
    window_start,
    service,
    count(*) AS span_count,
    count(*) FILTER (status_code = 2) AS errors,
    errors / span_count AS error_share
FROM slid
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 10 SECOND FROM started)
GROUP BY window_start, service
