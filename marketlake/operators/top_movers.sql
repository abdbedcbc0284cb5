-- Up to five of the day's gainers and five losers, by rank then coin id.
WITH firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY coin_id, snapshot_time, source
            ORDER BY created_at, price, symbol NULLS FIRST, name NULLS FIRST, market_cap, volume,
                     circulating_supply NULLS FIRST, price_change_24h NULLS FIRST,
                     price_change_7d NULLS FIRST, price_change_30d NULLS FIRST) AS rn
        FROM market_snapshots
        WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL
          AND market_cap IS NOT NULL AND volume IS NOT NULL
          AND price >= 0 AND market_cap >= 0 AND volume >= 0)
    WHERE rn = 1),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY coin_id ORDER BY snapshot_time DESC, source DESC) AS rl
        FROM firsts WHERE price_change_24h IS NOT NULL)
    WHERE rl = 1 AND price_change_24h <> 0),
ranked AS (
    SELECT *, CASE WHEN price_change_24h > 0 THEN 'gainer' ELSE 'loser' END AS side,
        rank() OVER (PARTITION BY price_change_24h > 0 ORDER BY
            CASE WHEN price_change_24h > 0 THEN -price_change_24h ELSE price_change_24h END) AS rk
    FROM latest),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY side ORDER BY rk, coin_id) AS n FROM ranked WHERE rk <= 10)
SELECT side, coin_id, symbol, price_change_24h, CAST(rk AS INTEGER) AS rank_position
FROM numbered WHERE n <= 5
