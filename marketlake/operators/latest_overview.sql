-- The newest stored overview row of the daily backfill.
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
daily AS (
    SELECT * FROM (SELECT *, CAST(timezone('UTC', snapshot_time) AS DATE) AS d,
        row_number() OVER (PARTITION BY coin_id, CAST(timezone('UTC', snapshot_time) AS DATE)
                           ORDER BY snapshot_time DESC, source DESC) AS rl FROM firsts)
    WHERE rl = 1),
days AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
coins AS (SELECT DISTINCT coin_id FROM daily),
grid AS (SELECT day, coin_id FROM days, coins),
carried AS (
    SELECT g.day, dl.* FROM grid g ASOF JOIN daily dl ON g.coin_id = dl.coin_id AND g.day >= dl.d),
agg AS (
    SELECT day, sum(market_cap) AS cap, sum(volume) AS vol, count(*) AS coins,
        max(CASE WHEN coin_id = 'bitcoin' THEN price END) AS btc_price,
        max(CASE WHEN coin_id = 'ethereum' THEN price END) AS eth_price,
        max(CASE WHEN coin_id = 'bitcoin' THEN market_cap END) AS btc_cap,
        max(CASE WHEN coin_id = 'ethereum' THEN market_cap END) AS eth_cap
    FROM carried GROUP BY day)
SELECT day AS snapshot_date,
    CAST(cap AS DECIMAL(36,2)) AS total_market_cap, CAST(vol AS DECIMAL(36,2)) AS total_volume,
    btc_price, eth_price,
    CASE WHEN cap > 0 AND btc_cap IS NOT NULL THEN CAST(CAST(
        (2 * CAST(btc_cap * 100 AS HUGEINT) * 10000 + CAST(cap * 100 AS HUGEINT))
        // (2 * CAST(cap * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(6,2)) END AS btc_dominance,
    CASE WHEN cap > 0 AND eth_cap IS NOT NULL THEN CAST(CAST(
        (2 * CAST(eth_cap * 100 AS HUGEINT) * 10000 + CAST(cap * 100 AS HUGEINT))
        // (2 * CAST(cap * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(6,2)) END AS eth_dominance,
    CAST(coins AS INTEGER) AS coin_count
FROM agg ORDER BY day DESC LIMIT 1
