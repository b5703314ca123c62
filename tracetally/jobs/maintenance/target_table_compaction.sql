-- One row per service and 5-second window.
SELECT
    min(ts)::DATE AS day,
    min(ts) AS ts,
    service,
    sum(cnt)::BIGINT AS cnt,
    count(*) AS merged_rows
FROM stored_rollups
GROUP BY service, time_bucket(INTERVAL 5 SECOND, ts)
