-- One candle per inner array of each successful klines array of arrays.
WITH ok AS (
    SELECT * FROM feed_responses
    WHERE api_name = 'klines' AND status = 'success' AND json_valid(body)
      AND json_type(body) = 'ARRAY'),
el AS (
    SELECT response_id, request_key, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e FROM ok),
arrays AS (
    SELECT response_id, bool_and(json_type(e) = 'ARRAY') AS all_arrays FROM el GROUP BY response_id)
SELECT response_id, request_key AS symbol,
    TRY_CAST(e->>'$[1]' AS DECIMAL(24,8)) AS open,
    TRY_CAST(e->>'$[2]' AS DECIMAL(24,8)) AS high,
    TRY_CAST(e->>'$[3]' AS DECIMAL(24,8)) AS low,
    TRY_CAST(e->>'$[4]' AS DECIMAL(24,8)) AS close,
    TRY_CAST(e->>'$[5]' AS DECIMAL(30,4)) AS volume,
    make_timestamptz(TRY_CAST(e->>'$[0]' AS BIGINT) * 1000) AS "timestamp",
    'klines' AS source
FROM el JOIN arrays USING (response_id) WHERE all_arrays
