-- What the loaded table holds per day and service.
SELECT
    ts::DATE AS day,
    service,
    count(*) AS row_count,
    sum(cnt)::BIGINT AS total,
    date_trunc('second', max(ts)) AS newest,
    date_trunc('second', min(ts)) AS oldest
FROM stored_rollups
GROUP BY ALL
