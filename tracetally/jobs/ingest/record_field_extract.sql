-- The group values and the measure of each record, and whether a rollup would accept it.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM span_records
)
SELECT
    record_id,
    coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(doc, '$.service') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
        THEN doc ->> '$.service' END AS service,
    CASE WHEN json_type(doc, '$.http.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
        THEN doc ->> '$.http.status' END AS status,
    CASE WHEN json_type(doc, '$.http.cached') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
        THEN doc ->> '$.http.cached' END AS cached,
    CASE WHEN json_type(doc, '$.tags[0]') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
        THEN doc ->> '$.tags[0]' END AS first_tag,
    CASE WHEN json_type(doc, '$."peer name"') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
        THEN doc ->> '$."peer name"' END AS peer,
    TRY_CAST(regexp_extract(doc ->> '$.http.bytes', '^[+-]?[0-9]+$') AS BIGINT) AS bytes,
    event_ms IS NOT NULL AND service IS NOT NULL AND bytes IS NOT NULL AS accepted
FROM parsed
