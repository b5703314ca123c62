-- The fewest calls by which each service reaches each other one.
WITH RECURSIVE first_copies AS (
    SELECT * REPLACE (
        coalesce(service, '_unknown') AS service,
        nullif(parent_span_id, '') AS parent_span_id
    )
    FROM spans
    WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY trace_id, span_id)
), calls AS (
    SELECT DISTINCT parent.service AS caller, child.service AS callee
    FROM first_copies AS child
    JOIN first_copies AS parent
        ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
    WHERE caller <> callee
), paths AS (
    SELECT callee AS service, caller AS dependent, 1 AS hops FROM calls
    UNION
    SELECT callee, dependent, hops + 1
    FROM paths JOIN calls ON caller = service
    WHERE hops < (SELECT count(DISTINCT caller) FROM calls)
)
SELECT service, dependent, min(hops) AS hops FROM paths WHERE service <> dependent GROUP BY ALL
