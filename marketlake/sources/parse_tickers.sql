-- Watch-listed pairs from successful all-symbol ticker arrays.
WITH ok AS (
    SELECT * FROM feed_responses
    WHERE api_name = 'ticker_prices' AND status = 'success' AND json_valid(body)
      AND json_type(body) = 'ARRAY'),
el AS (
    SELECT response_id, fetched_at, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e FROM ok)
SELECT response_id, e->>'symbol' AS symbol, TRY_CAST(e->>'price' AS DECIMAL(24,8)) AS price,
    fetched_at AS snapshot_time, 'ticker_prices' AS source
FROM el
WHERE json_type(e) = 'OBJECT'
  AND e->>'symbol' IN (SELECT pair FROM watchlist WHERE pair IS NOT NULL)
