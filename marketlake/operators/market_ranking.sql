-- Each coin's latest row ranked by cap, 24h change (RANK) and volume (DENSE_RANK), NULLs first.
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
        PARTITION BY coin_id ORDER BY snapshot_time DESC, source DESC) AS rl FROM firsts)
    WHERE rl = 1)
SELECT coin_id, symbol, name, price, market_cap, volume, price_change_24h, price_change_7d,
    snapshot_time,
    CAST(rank() OVER (ORDER BY market_cap DESC NULLS FIRST) AS INTEGER) AS market_cap_rank,
    CAST(rank() OVER (ORDER BY price_change_24h DESC NULLS FIRST) AS INTEGER) AS gainer_rank,
    CAST(dense_rank() OVER (ORDER BY volume DESC NULLS FIRST) AS INTEGER) AS volume_rank
FROM latest
