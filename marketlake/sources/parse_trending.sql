-- One row per coins element with an item object of each successful trending object.
WITH ok AS (
    SELECT * FROM feed_responses
    WHERE api_name = 'trending' AND status = 'success' AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.coins') = 'ARRAY'),
el AS (
    SELECT response_id, fetched_at, unnest(CAST(json_extract(body, '$.coins[*]') AS JSON[])) AS e FROM ok),
items AS (SELECT response_id, fetched_at, e->'item' AS i FROM el WHERE json_type(e->'item') = 'OBJECT')
SELECT response_id, i->>'id' AS coin_id, upper(coalesce(i->>'symbol', '')) AS symbol, i->>'name' AS name,
    CASE WHEN json_type(i->'market_cap_rank') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(i->>'market_cap_rank' AS INTEGER) END AS market_cap_rank,
    fetched_at AS snapshot_time, 'trending' AS source
FROM items
