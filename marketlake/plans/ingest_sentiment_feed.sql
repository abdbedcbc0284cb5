-- Parsed readings that pass validation, one per key: earliest fetch, least
-- response id, then least value.
WITH parsed AS (
    WITH ok AS (
    SELECT * FROM feed_responses
    WHERE api_name = 'fear_greed' AND status = 'success' AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
el AS (
    SELECT response_id, fetched_at, unnest(CAST(json_extract(body, '$.data[*]') AS JSON[])) AS e FROM ok),
vals AS (
    SELECT response_id, fetched_at, e, TRY_CAST(e->>'value' AS DECIMAL(38,6)) AS v,
        TRY_CAST(e->>'timestamp' AS DECIMAL(38,6)) AS t FROM el)
SELECT response_id,
    CASE WHEN round(v) BETWEEN -32768 AND 32767 THEN CAST(round(v) AS SMALLINT) END AS index_value,
    CASE WHEN json_exists(e, '$.value_classification') THEN e->>'value_classification' ELSE '' END
        AS classification,
    CASE WHEN abs(t) < 100000000000 THEN make_timestamptz(CAST(t * 1000000 AS BIGINT)) END AS "timestamp",
    'fear_greed' AS source, fetched_at
FROM vals
),
valid AS (
    SELECT * FROM parsed
    WHERE index_value IS NOT NULL AND index_value BETWEEN 0 AND 100 AND "timestamp" IS NOT NULL
      AND classification IS NOT NULL),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY "timestamp", source
        ORDER BY fetched_at, response_id, index_value, classification NULLS FIRST) AS rn FROM valid)
    WHERE rn = 1)
SELECT index_value, classification, "timestamp", source FROM firsts
