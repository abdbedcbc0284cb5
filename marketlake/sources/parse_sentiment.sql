-- One reading per element of the data array of each successful fear_greed object.
WITH ok AS (
    SELECT * FROM feed_responses
    WHERE api_name = 'fear_greed' AND status = 'success' AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
el AS (
    SELECT response_id, unnest(CAST(json_extract(body, '$.data[*]') AS JSON[])) AS e FROM ok),
vals AS (
    SELECT response_id, e, TRY_CAST(e->>'value' AS DECIMAL(38,6)) AS v,
        TRY_CAST(e->>'timestamp' AS DECIMAL(38,6)) AS t FROM el)
SELECT response_id,
    CASE WHEN round(v) BETWEEN -32768 AND 32767 THEN CAST(round(v) AS SMALLINT) END AS index_value,
    CASE WHEN json_exists(e, '$.value_classification') THEN e->>'value_classification' ELSE '' END
        AS classification,
    CASE WHEN abs(t) < 100000000000 THEN make_timestamptz(CAST(t * 1000000 AS BIGINT)) END AS "timestamp",
    'fear_greed' AS source
FROM vals
