-- Daily per-coin summary over 90 days before the newest snapshot.  Per row,
-- r420 is 420 times the mean of the coin's last 7 prices in units of 1e-8
-- (exact, as every frame size divides 420); v30 the sample stddev of its last
-- 30 prices.  Day-level means use integer half-up division of exact sums.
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
rows AS (
    SELECT *, CAST(timezone('UTC', snapshot_time) AS DATE) AS d,
        CAST(price * 100000000 AS HUGEINT) AS p8
    FROM firsts
    WHERE snapshot_time >= (SELECT max(snapshot_time) FROM market_snapshots) - INTERVAL 90 DAY),
framed AS (
    SELECT *,
        sum(p8) OVER w7 * (420 // count(*) OVER w7) AS r420,
        stddev_samp(CAST(price AS DOUBLE)) OVER w30 AS v30,
        row_number() OVER (PARTITION BY coin_id, d ORDER BY snapshot_time DESC, source DESC) AS rl
    FROM rows
    WINDOW w7 AS (PARTITION BY coin_id ORDER BY snapshot_time, source ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY coin_id ORDER BY snapshot_time, source ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
daily AS (
    SELECT coin_id, d,
        max(CASE WHEN rl = 1 THEN name END) AS coin_name,
        max(CASE WHEN rl = 1 THEN symbol END) AS symbol,
        max(CASE WHEN rl = 1 THEN price END) AS latest_price,
        sum(p8) AS s, count(*) AS n, max(price) AS highest_price, min(price) AS lowest_price,
        max(market_cap) AS market_cap, max(circulating_supply) AS circulating_supply,
        sum(r420) AS sr, avg(v30) AS volatility,
        sum(CAST(price_change_24h * 10000 AS HUGEINT)) AS c1, count(price_change_24h) AS n1,
        sum(CAST(price_change_7d * 10000 AS HUGEINT)) AS c7, count(price_change_7d) AS n7,
        sum(CAST(price_change_30d * 10000 AS HUGEINT)) AS c30, count(price_change_30d) AS n30
    FROM framed GROUP BY coin_id, d)
SELECT coin_id, d AS snapshot_date, coin_name, symbol,
    CAST(CAST((2 * s + n) // (2 * n) AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(24,8)) AS avg_price,
    highest_price, lowest_price, latest_price, market_cap, circulating_supply,
    CAST(CAST((2 * sr + 420 * n) // (840 * n) AS DECIMAL(38,0)) * 0.00000001
         AS DECIMAL(24,8)) AS rolling_avg_7d,
    volatility,
    CASE WHEN n1 > 0 THEN CAST(CAST(sign(c1) * ((2 * abs(c1) + n1) // (2 * n1)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS price_change_24h,
    CASE WHEN n7 > 0 THEN CAST(CAST(sign(c7) * ((2 * abs(c7) + n7) // (2 * n7)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS price_change_7d,
    CASE WHEN n30 > 0 THEN CAST(CAST(sign(c30) * ((2 * abs(c30) + n30) // (2 * n30)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS price_change_30d
FROM daily
