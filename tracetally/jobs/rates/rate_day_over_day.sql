-- Each hourly total beside that of a day earlier.
WITH hourly AS (
    SELECT service, date_trunc('hour', ts) AS hour_start, sum(cnt)::BIGINT AS total
    FROM stored_rollups
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (hour_start + INTERVAL 24 HOUR AS hour_start) FROM hourly
)
SELECT
    service,
    hour_start,
    coalesce(hourly.total, 0) AS total,
    coalesce(earlier.total, 0) AS previous_total,
    (coalesce(hourly.total, 0) - earlier.total) / nullif(earlier.total, 0) AS change
FROM hourly FULL JOIN earlier USING (service, hour_start)
WHERE hour_start <= (SELECT max(ts) FROM stored_rollups)
