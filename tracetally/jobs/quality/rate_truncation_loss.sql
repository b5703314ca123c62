-- The span weight per service, and what is left of it when each window's remainder is dropped.
WITH per_window AS (
    SELECT coalesce(service, '_unknown') AS service, 2 * count(*) AS window_weight
    FROM spans
    WHERE start_ns > 0
    GROUP BY 1, start_ns // 5_000_000_000
)
SELECT
    service,
    count(*) AS windows,
    count(*) FILTER (window_weight < 5) AS zero_windows,
    sum(window_weight)::BIGINT AS weight,
    sum(window_weight - window_weight % 5)::BIGINT AS shown_weight,
    sum(window_weight % 5) / sum(window_weight) AS lost_share
FROM per_window
GROUP BY service
