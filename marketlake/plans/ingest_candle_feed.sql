-- Collected candles that pass validation, one per key: earliest fetch, least
-- response id, then least close.
WITH parsed AS (
    WITH ok AS (
    SELECT * FROM feed_responses
    WHERE api_name = 'klines' AND status = 'success' AND json_valid(body)
      AND json_type(body) = 'ARRAY'
      AND request_key IN (SELECT pair FROM watchlist WHERE pair IS NOT NULL)),
el AS (
    SELECT response_id, request_key, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e FROM ok),
checked AS (
    SELECT *, json_type(e) = 'ARRAY' AND json_array_length(e) >= 6
        AND TRY_CAST(e->>'$[0]' AS DOUBLE) IS NOT NULL AND TRY_CAST(e->>'$[1]' AS DOUBLE) IS NOT NULL
        AND TRY_CAST(e->>'$[2]' AS DOUBLE) IS NOT NULL AND TRY_CAST(e->>'$[3]' AS DOUBLE) IS NOT NULL
        AND TRY_CAST(e->>'$[4]' AS DOUBLE) IS NOT NULL AND TRY_CAST(e->>'$[5]' AS DOUBLE) IS NOT NULL
        AND TRY_CAST(e->>'$[0]' AS DECIMAL(38,6)) = floor(TRY_CAST(e->>'$[0]' AS DECIMAL(38,6))) AS parses
    FROM el),
good AS (SELECT response_id FROM checked GROUP BY response_id HAVING bool_and(coalesce(parses, false)))
SELECT response_id, request_key AS symbol,
    TRY_CAST(e->>'$[1]' AS DECIMAL(24,8)) AS open,
    TRY_CAST(e->>'$[2]' AS DECIMAL(24,8)) AS high,
    TRY_CAST(e->>'$[3]' AS DECIMAL(24,8)) AS low,
    TRY_CAST(e->>'$[4]' AS DECIMAL(24,8)) AS close,
    TRY_CAST(e->>'$[5]' AS DECIMAL(30,4)) AS volume,
    make_timestamptz(TRY_CAST(e->>'$[0]' AS BIGINT) * 1000) AS "timestamp",
    'klines' AS source, (SELECT fetched_at FROM feed_responses f WHERE f.response_id = checked.response_id) AS fetched_at
FROM checked WHERE response_id IN (SELECT response_id FROM good)
),
valid AS (
    SELECT * FROM parsed
    WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
      AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND volume IS NOT NULL AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0
      AND volume >= 0 AND high >= low AND close >= low AND close <= high),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY symbol, "timestamp", source
        ORDER BY fetched_at, response_id, close, volume, open, high, low) AS rn FROM valid)
    WHERE rn = 1)
SELECT symbol, open, high, low, close, volume, "timestamp", source FROM firsts
