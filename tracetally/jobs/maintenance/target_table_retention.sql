-- The rows that are less than seven days old.
SELECT ts::DATE AS day, ts, service, cnt
FROM stored_rollups
WHERE ts + INTERVAL 7 DAY > TIMESTAMP '2025-03-15 06:00:00'
