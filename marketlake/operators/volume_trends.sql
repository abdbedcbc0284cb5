-- Daily mean volume per coin over 60 days before the newest snapshot, its
-- 7-day-row mean and the change from the previous day with data.  s is the
-- day's volume sum in units of 1e-2, m18 the daily mean in units of 1e-18.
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
    WHERE snapshot_time >= (SELECT max(snapshot_time) FROM market_snapshots) - INTERVAL 60 DAY),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY coin_id, d ORDER BY snapshot_time DESC, source DESC) AS rl
    FROM rows),
daily AS (
    SELECT coin_id, d, max(CASE WHEN rl = 1 THEN symbol END) AS symbol,
        sum(CAST(volume * 100 AS HUGEINT)) AS s, count(*) AS n
    FROM ranked GROUP BY coin_id, d),
means AS (SELECT *, (2 * s * 10000000000000000 + n) // (2 * n) AS m18 FROM daily),
framed AS (
    SELECT *, sum(m18) OVER w7 AS s7, count(*) OVER w7 AS n7,
        lag(s) OVER w AS ps, lag(n) OVER w AS pn
    FROM means
    WINDOW w AS (PARTITION BY coin_id ORDER BY d),
           w7 AS (PARTITION BY coin_id ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
change AS (
    -- (d - p) / p * 100 = (s * pn - ps * n) * 100 / (ps * n), half up at 2 places.
    SELECT *, (s * pn - ps * n) * 10000 AS num, ps * n AS den FROM framed)
SELECT coin_id, d AS snapshot_date, symbol,
    CAST(CAST((2 * s + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(30,2)) AS daily_volume,
    CAST(CAST((2 * s7 + n7 * 10000000000000000) // (2 * n7 * 10000000000000000) AS DECIMAL(38,0))
         * 0.01 AS DECIMAL(30,2)) AS avg_7d_volume,
    CASE WHEN ps > 0 AND abs(sign(num) * ((2 * abs(num) + den) // (2 * den))) < 100000000
         THEN CAST(CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) AS DECIMAL(38,0)) * 0.01
                   AS DECIMAL(10,4)) END AS volume_change_pct
FROM change
