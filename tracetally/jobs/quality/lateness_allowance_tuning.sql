-- The records that would be late under each allowance.
WITH used AS (
    SELECT received_at, event_ms FROM span_records WHERE event_ms > 0
), marks AS (
    SELECT received_at, max(max(event_ms)) OVER earlier AS high_mark
    FROM used
    GROUP BY received_at
    WINDOW earlier AS (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), delays AS (
    SELECT high_mark - (event_ms // 5000 + 1) * 5000 AS behind_ms
    FROM used JOIN marks USING (received_at)
), counted AS (
    SELECT
        allowance_seconds,
        (SELECT count(*) FROM used) AS record_count,
        (SELECT count(*) FROM delays WHERE behind_ms >= allowance_seconds * 1000) AS late_records
    FROM unnest([0, 5, 10, 30, 60, 300, 1800]) AS allowances (allowance_seconds)
)
SELECT *, late_records / nullif(record_count, 0) AS late_share FROM counted
