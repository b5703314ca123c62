-- Nearest-rank percentiles of the time from a span's end to its arrival.
WITH listed AS (
    SELECT
        coalesce(service, '_unknown') AS service,
        list_sort(list(epoch_us(received_at) // 1000 - end_ns // 1_000_000)) AS lags
    FROM spans
    WHERE end_ns > 0
    GROUP BY ALL
)
SELECT
    service,
    len(lags) AS row_count,
    lags[(50 * len(lags) + 99) // 100] AS p50_ms,
    lags[(95 * len(lags) + 99) // 100] AS p95_ms,
    lags[(99 * len(lags) + 99) // 100] AS p99_ms,
    lags[-1] AS max_ms,
    len([lag_ms FOR lag_ms IN lags IF lag_ms > 10_000]) AS over_10s
FROM listed
