-- The closed sessions of each trace; a pause of over 30 seconds begins a new one.
WITH started AS (
    SELECT
        * REPLACE (coalesce(service, '_unknown') AS service),
        make_timestamp(start_ns // 1_000_000 * 1000) AS event_time
    FROM spans
    WHERE start_ns > 0 AND trace_id IS NOT NULL
), paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY trace_id ORDER BY event_time) AS pause
    FROM started
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 SECOND) OVER in_time AS session_number
    FROM paused
    WINDOW in_time AS (PARTITION BY trace_id ORDER BY event_time)
)
SELECT
    trace_id,
    min(event_time) AS first_start,
    max(event_time) AS last_start,
    count(*) AS span_count,
    count(*) FILTER (status_code = 2) AS errors,
    count(*) FILTER (coalesce(parent_span_id, '') = '') AS roots
FROM numbered
GROUP BY trace_id, session_number
HAVING last_start <= (SELECT max(event_time) - INTERVAL 40 SECOND FROM started)
