-- Daily OHLC and mean per coin over 365 days before the newest snapshot, with
-- 7- and 30-day-row means of the daily mean.  Means use integer half-up
-- division: s is the day's price sum in units of 1e-8, m18 the daily mean in
-- units of 1e-18.  Prices are non-negative here.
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
    SELECT *, CAST(timezone('UTC', snapshot_time) AS DATE) AS d FROM firsts
    WHERE snapshot_time >= (SELECT max(snapshot_time) FROM market_snapshots) - INTERVAL 365 DAY),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY coin_id, d ORDER BY snapshot_time DESC, source DESC) AS rl,
        row_number() OVER (PARTITION BY coin_id, d ORDER BY snapshot_time, source) AS rf
    FROM rows),
daily AS (
    SELECT coin_id, d,
        max(CASE WHEN rl = 1 THEN symbol END) AS symbol,
        max(CASE WHEN rf = 1 THEN price END) AS open_price,
        max(CASE WHEN rl = 1 THEN price END) AS close_price,
        max(price) AS high_price, min(price) AS low_price,
        sum(CAST(price * 100000000 AS HUGEINT)) AS s, count(*) AS n
    FROM ranked GROUP BY coin_id, d),
means AS (SELECT *, (2 * s * 10000000000 + n) // (2 * n) AS m18 FROM daily),
framed AS (
    SELECT *,
        sum(m18) OVER w7 AS s7, count(*) OVER w7 AS n7,
        sum(m18) OVER w30 AS s30, count(*) OVER w30 AS n30
    FROM means
    WINDOW w7 AS (PARTITION BY coin_id ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY coin_id ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT coin_id, d AS snapshot_date, symbol, open_price, close_price, high_price, low_price,
    CAST(CAST((2 * s + n) // (2 * n) AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(24,8)) AS avg_price,
    CAST(CAST((2 * s7 + n7 * 10000000000) // (2 * n7 * 10000000000) AS DECIMAL(38,0)) * 0.00000001
         AS DECIMAL(24,8)) AS ma_7d,
    CAST(CAST((2 * s30 + n30 * 10000000000) // (2 * n30 * 10000000000) AS DECIMAL(38,0)) * 0.00000001
         AS DECIMAL(24,8)) AS ma_30d
FROM framed
