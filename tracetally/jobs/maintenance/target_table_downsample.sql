-- Totals, mean and peak rates in buckets that grow with age.
WITH windows AS (
    SELECT
        CASE WHEN ts >= '2025-03-14' THEN 60 WHEN ts >= '2025-03-08' THEN 3600 ELSE 86400 END
            AS bucket_seconds,
        time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
        service,
        sum(cnt) AS rate
    FROM stored_rollups
    GROUP BY ALL
)
SELECT
    bucket_seconds,
    time_bucket(to_seconds(bucket_seconds), window_start) AS bucket_start,
    service,
    sum(rate)::BIGINT AS total,
    sum(rate) * 5 / bucket_seconds AS mean_rate,
    max(rate)::BIGINT AS peak_rate
FROM windows
GROUP BY bucket_seconds, bucket_start, service
