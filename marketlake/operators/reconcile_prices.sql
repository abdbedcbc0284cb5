WITH accepted AS (
  SELECT * FROM market_snapshots
  WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND price >= 0 AND market_cap >= 0 AND volume >= 0
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_time, source ORDER BY created_at, price) = 1
), final AS (
  SELECT * FROM candles
  WHERE symbol IS NOT NULL AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND volume >= 0
    AND high >= low AND close BETWEEN low AND high
  QUALIFY row_number() OVER (
    PARTITION BY symbol, timestamp, source
    ORDER BY created_at DESC, volume DESC, close DESC, high DESC, low DESC, open DESC) = 1
), gaps AS (
  SELECT m.coin_id, CAST(m.snapshot_time AS DATE) AS snapshot_date, w.pair, m.price, c.low, c.high,
         CASE WHEN c.close > 0 THEN
           abs(CAST(m.price AS DOUBLE) - CAST(c.close AS DOUBLE)) / CAST(c.close AS DOUBLE) * 100 END AS gap
  FROM accepted m
  JOIN (SELECT DISTINCT coin_id, pair FROM watchlist) w USING (coin_id)
  JOIN final c ON c.symbol = w.pair AND date_trunc('hour', c.timestamp) = date_trunc('hour', m.snapshot_time)
)
SELECT coin_id, snapshot_date, pair, count(*) AS comparisons, count(*) FILTER (price < low OR price > high) AS outside,
       avg(gap) AS mean_gap_pct, max(gap) AS max_gap_pct
FROM gaps GROUP BY ALL
