-- Every quarter hour of the week for each service, with a trailing mean.
WITH buckets AS (
    SELECT service, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start, sum(cnt) AS known
    FROM stored_rollups
    WHERE ts >= '2025-03-08' AND ts < '2025-03-15'
    GROUP BY ALL
), grid AS (
    SELECT service, TIMESTAMP '2025-03-08' + to_minutes(15 * unnest(range(672))) AS bucket_start
    FROM (SELECT DISTINCT service FROM buckets)
), filled AS (
    SELECT service, bucket_start, coalesce(known, 0)::BIGINT AS total, total * 5 / 900 AS rate
    FROM grid LEFT JOIN buckets USING (service, bucket_start)
)
SELECT
    *, avg(rate) OVER (PARTITION BY service ORDER BY bucket_start ROWS 3 PRECEDING) AS smoothed_rate
FROM filled
