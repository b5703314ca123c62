WITH stored AS (
    SELECT ts::DATE AS day, date_trunc('second', ts) AS "timestamp", service, cnt AS count
    FROM stored_rollups
)
SELECT day,
    row_number() OVER (
        PARTITION BY day
        ORDER BY date_trunc('hour', "timestamp"), service, count DESC, "timestamp" DESC
    ) AS position,
    "timestamp", service, count
FROM stored
