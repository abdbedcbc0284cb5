-- Coins whose latest non-NULL 24h change is positive, ranked with ties, top 10.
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
    WHERE rl = 1 AND price_change_24h > 0),
ranked AS (SELECT *, rank() OVER (ORDER BY price_change_24h DESC) AS rk FROM latest)
SELECT coin_id, symbol, name AS coin_name, price, price_change_24h, market_cap, volume,
    CAST(rk AS INTEGER) AS rank_position,
    CAST(timezone('UTC', (SELECT max(snapshot_time) FROM market_snapshots)) AS DATE) AS snapshot_date
FROM ranked WHERE rk <= 10
