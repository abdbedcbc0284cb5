-- Every sentiment day (90 days before the newest snapshot) beside bitcoin's
-- close and 7-day mean from the price history at the same instant; the
-- previous close is that of the previous sentiment row.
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
sfirsts AS (
    SELECT index_value, classification, "timestamp", source FROM (
        SELECT *, row_number() OVER (
            PARTITION BY "timestamp", source
            ORDER BY created_at, index_value, classification NULLS FIRST) AS rn
        FROM sentiment_readings
        WHERE index_value IS NOT NULL AND index_value BETWEEN 0 AND 100)
    WHERE rn = 1),
clock AS (SELECT max(snapshot_time) AS as_of FROM market_snapshots),
srows AS (
    SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM sfirsts
    WHERE "timestamp" >= (SELECT as_of FROM clock) - INTERVAL 90 DAY),
sdaily AS (SELECT d, sum(CAST(index_value AS BIGINT)) AS s, count(*) AS n FROM srows GROUP BY d),
smart AS (
    SELECT d AS snapshot_date, CAST((2 * s + n) // (2 * n) AS DECIMAL(5,2)) AS avg_index,
        CASE WHEN s <= 25 * n THEN 'Extreme Fear' WHEN s <= 45 * n THEN 'Fear'
             WHEN s <= 55 * n THEN 'Neutral' WHEN s <= 75 * n THEN 'Greed'
             ELSE 'Extreme Greed' END AS classification
    FROM sdaily),
prows AS (
    SELECT *, CAST(timezone('UTC', snapshot_time) AS DATE) AS d FROM firsts
    WHERE coin_id = 'bitcoin' AND snapshot_time >= (SELECT as_of FROM clock) - INTERVAL 365 DAY),
pranked AS (
    SELECT *, row_number() OVER (PARTITION BY d ORDER BY snapshot_time DESC, source DESC) AS rl FROM prows),
pdaily AS (
    SELECT d, max(CASE WHEN rl = 1 THEN price END) AS close_price,
        sum(CAST(price * 100000000 AS HUGEINT)) AS s, count(*) AS n
    FROM pranked GROUP BY d),
pmeans AS (SELECT *, (2 * s * 10000000000 + n) // (2 * n) AS m18 FROM pdaily),
pmart AS (
    SELECT d AS snapshot_date, close_price AS btc_close,
        CAST(CAST((2 * sum(m18) OVER w7 + count(*) OVER w7 * 10000000000)
                  // (2 * count(*) OVER w7 * 10000000000) AS DECIMAL(38,0)) * 0.00000001
             AS DECIMAL(24,8)) AS btc_ma7
    FROM pmeans WINDOW w7 AS (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
joined AS (
    SELECT s.*, p.btc_close, p.btc_ma7,
        lag(p.btc_close) OVER (ORDER BY s.snapshot_date) AS btc_prev_close
    FROM smart s LEFT JOIN pmart p USING (snapshot_date)),
change AS (
    SELECT *, CAST((btc_close - btc_prev_close) * 100000000 AS HUGEINT) * 10000 AS num,
        CAST(btc_prev_close * 100000000 AS HUGEINT) AS den FROM joined)
SELECT snapshot_date, avg_index, classification, btc_close, btc_ma7, btc_prev_close,
    CASE WHEN den <> 0 THEN CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den)))
         AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS btc_daily_change_pct
FROM change ORDER BY snapshot_date DESC
