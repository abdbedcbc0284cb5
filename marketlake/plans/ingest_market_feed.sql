-- Parsed market rows that pass validation, one per key: earliest fetch, least
-- response id, then least price.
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
