-- Distinct values, groups and rollup rows per span attribute key.
WITH started AS (
    SELECT * REPLACE (coalesce(service, '_unknown') AS service) FROM spans WHERE start_ns > 0
), entries AS (
    SELECT
        row_id,
        service,
        start_ns,
        unnest(attributes, recursive := true),
        generate_subscripts(attributes, 1) AS place
    FROM started
), deciding AS (
    SELECT * FROM entries QUALIFY place = max(place) OVER (PARTITION BY row_id, key)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY key, value) AS uses
    FROM deciding
    WHERE key IS NOT NULL AND value IS NOT NULL
)
SELECT
    key AS attribute_key,
    count(*) AS span_count,
    count(DISTINCT value) AS distinct_values,
    count(DISTINCT (service, value)) AS group_count,
    count(DISTINCT (service, value, start_ns // 5_000_000_000)) AS rollup_rows,
    max(uses) AS top_value_count
FROM counted
GROUP BY ALL
