-- Row counts of the stored raw and processed tables after all responses are
-- loaded: each layer holds one row per kept key of its feed.
WITH market AS (
WITH parsed AS (
    WITH ok AS (
    SELECT * FROM feed_responses
    WHERE api_name = 'coin_markets' AND status = 'success' AND json_valid(body)
      AND json_type(body) = 'ARRAY'),
el AS (
    SELECT response_id, fetched_at, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e FROM ok)
SELECT response_id, e->>'id' AS coin_id, upper(coalesce(e->>'symbol', '')) AS symbol,
    e->>'name' AS name,
    TRY_CAST(e->>'current_price' AS DECIMAL(24,8)) AS price,
    TRY_CAST(e->>'market_cap' AS DECIMAL(30,2)) AS market_cap,
    TRY_CAST(e->>'total_volume' AS DECIMAL(30,2)) AS volume,
    TRY_CAST(e->>'circulating_supply' AS DECIMAL(30,4)) AS circulating_supply,
    TRY_CAST(e->>'price_change_percentage_24h' AS DECIMAL(10,4)) AS price_change_24h,
    TRY_CAST(e->>'price_change_percentage_7d_in_currency' AS DECIMAL(10,4)) AS price_change_7d,
    TRY_CAST(e->>'price_change_percentage_30d_in_currency' AS DECIMAL(10,4)) AS price_change_30d,
    fetched_at, fetched_at AS snapshot_time, 'coin_markets' AS source
FROM el WHERE json_type(e) = 'OBJECT'
),
valid AS (
    SELECT * FROM parsed
    WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL
      AND market_cap IS NOT NULL AND volume IS NOT NULL
      AND price >= 0 AND market_cap >= 0 AND volume >= 0),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY coin_id, snapshot_time, source
        ORDER BY fetched_at, response_id, price, symbol, name NULLS FIRST, market_cap, volume,
                 circulating_supply NULLS FIRST, price_change_24h NULLS FIRST,
                 price_change_7d NULLS FIRST, price_change_30d NULLS FIRST) AS rn FROM valid)
    WHERE rn = 1)
SELECT coin_id, symbol, name, price, market_cap, volume, circulating_supply,
       price_change_24h, price_change_7d, price_change_30d, snapshot_time, source
FROM firsts
),
candles AS (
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
        ORDER BY fetched_at, response_id, close, open, high, low, volume) AS rn FROM valid)
    WHERE rn = 1)
SELECT symbol, open, high, low, close, volume, "timestamp", source FROM firsts
),
sentiment AS (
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
)
SELECT 'raw_market' AS "table", CAST(count(*) AS BIGINT) AS "rows" FROM market
UNION ALL
SELECT 'raw_candles' AS "table", CAST(count(*) AS BIGINT) AS "rows" FROM candles
UNION ALL
SELECT 'raw_sentiment' AS "table", CAST(count(*) AS BIGINT) AS "rows" FROM sentiment
UNION ALL
SELECT 'processed_market' AS "table", CAST(count(*) AS BIGINT) AS "rows" FROM market
UNION ALL
SELECT 'processed_candles' AS "table", CAST(count(*) AS BIGINT) AS "rows" FROM candles
UNION ALL
SELECT 'processed_sentiment' AS "table", CAST(count(*) AS BIGINT) AS "rows" FROM sentiment
