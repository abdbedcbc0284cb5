WITH accepted AS (
  SELECT * FROM market_snapshots
  WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND price >= 0 AND market_cap >= 0 AND volume >= 0
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_time, source ORDER BY created_at, price) = 1
), closes AS (
  SELECT coin_id, CAST(snapshot_time AS DATE) AS day,
         CAST(arg_max(price, (snapshot_time, source)) AS DOUBLE) AS close
  FROM accepted GROUP BY ALL
), days AS (
  SELECT c.coin_id, c.day, c.close / p.close - 1 AS r,
         max(c.close) OVER (PARTITION BY c.coin_id ORDER BY c.day) AS peak, c.close
  FROM closes c LEFT JOIN closes p ON p.coin_id = c.coin_id AND p.day = c.day - 1 AND p.close > 0
), paired AS (
  SELECT d.coin_id, count(*) AS n, corr(d.r, b.r) AS corr, max(d.r) - min(d.r) AS a, max(b.r) - min(b.r) AS b
  FROM days d JOIN days b ON b.coin_id = 'bitcoin' AND b.day = d.day
  WHERE d.r IS NOT NULL AND b.r IS NOT NULL GROUP BY d.coin_id
)
SELECT d.coin_id, count(*) AS days, stddev_samp(d.r) AS volatility,
       max(CASE WHEN peak > 0 THEN (peak - close) / peak * 100 ELSE 0 END) AS max_drawdown_pct,
       any_value(CASE WHEN n >= 3 AND a > 1e-12 AND b > 1e-12 THEN corr END) AS btc_correlation
FROM days d LEFT JOIN paired USING (coin_id) GROUP BY d.coin_id
