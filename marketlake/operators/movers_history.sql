-- Daily gainers and losers, each coin carried by its latest row with a 24h
-- change before the day's end; top 10 with ties per side.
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
all_days AS (SELECT CAST(timezone('UTC', snapshot_time) AS DATE) AS d FROM firsts),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM all_days),
daily AS (
    SELECT * FROM (SELECT *, CAST(timezone('UTC', snapshot_time) AS DATE) AS d,
        row_number() OVER (PARTITION BY coin_id, CAST(timezone('UTC', snapshot_time) AS DATE)
                           ORDER BY snapshot_time DESC, source DESC) AS rl
        FROM firsts WHERE price_change_24h IS NOT NULL)
    WHERE rl = 1),
coins AS (SELECT DISTINCT coin_id FROM daily),
grid AS (SELECT day, coin_id FROM days, coins),
carried AS (
    SELECT g.day, dl.* FROM grid g ASOF JOIN daily dl ON g.coin_id = dl.coin_id AND g.day >= dl.d),
sided AS (
    SELECT *, CASE WHEN price_change_24h > 0 THEN 'gainer' ELSE 'loser' END AS side
    FROM carried WHERE price_change_24h <> 0),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY day, side ORDER BY
        CASE WHEN side = 'gainer' THEN -price_change_24h ELSE price_change_24h END) AS rk
    FROM sided)
SELECT day AS snapshot_date, side, coin_id, symbol, name AS coin_name, price, price_change_24h,
    market_cap, volume, CAST(rk AS INTEGER) AS rank_position
FROM ranked WHERE rk <= 10
