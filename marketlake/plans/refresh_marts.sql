-- Rows each of the eight marts holds after one refresh at the newest snapshot.
SELECT 'coin_summary' AS mart, CAST(count(*) AS BIGINT) AS "rows" FROM (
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
)
UNION ALL
SELECT 'market_overview' AS mart, CAST(count(*) AS BIGINT) AS "rows" FROM (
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
    WHERE rl = 1),
agg AS (
    SELECT sum(market_cap) AS cap, sum(volume) AS vol, count(*) AS coins,
        max(CASE WHEN coin_id = 'bitcoin' THEN price END) AS btc_price,
        max(CASE WHEN coin_id = 'ethereum' THEN price END) AS eth_price,
        max(CASE WHEN coin_id = 'bitcoin' THEN market_cap END) AS btc_cap,
        max(CASE WHEN coin_id = 'ethereum' THEN market_cap END) AS eth_cap
    FROM latest)
SELECT CAST(timezone('UTC', (SELECT max(snapshot_time) FROM market_snapshots)) AS DATE) AS snapshot_date,
    CAST(cap AS DECIMAL(36,2)) AS total_market_cap, CAST(vol AS DECIMAL(36,2)) AS total_volume,
    btc_price, eth_price,
    CASE WHEN cap > 0 AND btc_cap IS NOT NULL THEN CAST(CAST(
        (2 * CAST(btc_cap * 100 AS HUGEINT) * 10000 + CAST(cap * 100 AS HUGEINT))
        // (2 * CAST(cap * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(6,2)) END AS btc_dominance,
    CASE WHEN cap > 0 AND eth_cap IS NOT NULL THEN CAST(CAST(
        (2 * CAST(eth_cap * 100 AS HUGEINT) * 10000 + CAST(cap * 100 AS HUGEINT))
        // (2 * CAST(cap * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(6,2)) END AS eth_dominance,
    CAST(coins AS INTEGER) AS coin_count
FROM agg
)
UNION ALL
SELECT 'top_gainers' AS mart, CAST(count(*) AS BIGINT) AS "rows" FROM (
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
)
UNION ALL
SELECT 'top_losers' AS mart, CAST(count(*) AS BIGINT) AS "rows" FROM (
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
    WHERE rl = 1 AND price_change_24h < 0),
ranked AS (SELECT *, rank() OVER (ORDER BY price_change_24h ASC) AS rk FROM latest)
SELECT coin_id, symbol, name AS coin_name, price, price_change_24h, market_cap, volume,
    CAST(rk AS INTEGER) AS rank_position,
    CAST(timezone('UTC', (SELECT max(snapshot_time) FROM market_snapshots)) AS DATE) AS snapshot_date
FROM ranked WHERE rk <= 10
)
UNION ALL
SELECT 'volume_trends' AS mart, CAST(count(*) AS BIGINT) AS "rows" FROM (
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
)
UNION ALL
SELECT 'price_history' AS mart, CAST(count(*) AS BIGINT) AS "rows" FROM (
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
)
UNION ALL
SELECT 'daily_sentiment' AS mart, CAST(count(*) AS BIGINT) AS "rows" FROM (
WITH sfirsts AS (
    SELECT index_value, classification, "timestamp", source FROM (
        SELECT *, row_number() OVER (
            PARTITION BY "timestamp", source
            ORDER BY created_at, index_value, classification NULLS FIRST) AS rn
        FROM sentiment_readings
        WHERE index_value IS NOT NULL AND index_value BETWEEN 0 AND 100)
    WHERE rn = 1),
rows AS (
    SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM sfirsts
    WHERE "timestamp" >= (SELECT max(snapshot_time) FROM market_snapshots) - INTERVAL 90 DAY),
daily AS (
    SELECT d, sum(CAST(index_value AS BIGINT)) AS s, count(*) AS n,
           min(index_value) AS min_index, max(index_value) AS max_index
    FROM rows GROUP BY d)
SELECT d AS snapshot_date,
    CAST((2 * s + n) // (2 * n) AS DECIMAL(5,2)) AS avg_index,
    CASE WHEN s <= 25 * n THEN 'Extreme Fear' WHEN s <= 45 * n THEN 'Fear'
         WHEN s <= 55 * n THEN 'Neutral' WHEN s <= 75 * n THEN 'Greed'
         ELSE 'Extreme Greed' END AS classification,
    min_index, max_index
FROM daily
)
UNION ALL
SELECT 'run_health' AS mart, CAST(count(*) AS BIGINT) AS "rows" FROM (
WITH rows AS (
    SELECT *, CAST(timezone('UTC', run_time) AS DATE) AS d FROM run_logs
    WHERE run_time >= (SELECT max(snapshot_time) FROM market_snapshots) - INTERVAL 30 DAY),
daily AS (
    SELECT d, count(*) AS total, count(*) FILTER (WHERE status = 'success') AS ok,
        count(*) FILTER (WHERE status = 'failed') AS bad,
        sum(CAST(execution_time * 10000 AS HUGEINT)) AS s, count(execution_time) AS n,
        sum(rows_processed) AS rp, sum(rows_rejected) AS rr
    FROM rows GROUP BY d)
SELECT d AS snapshot_date, CAST(total AS INTEGER) AS total_runs,
    CAST(ok AS INTEGER) AS successful_runs, CAST(bad AS INTEGER) AS failed_runs,
    CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)) AS DECIMAL(38,0))
         * 0.01 AS DECIMAL(10,2)) END AS avg_execution_time,
    CAST(rp AS BIGINT) AS total_rows_processed, CAST(rr AS BIGINT) AS total_rows_rejected
FROM daily
)
