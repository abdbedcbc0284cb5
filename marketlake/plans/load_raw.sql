WITH market AS (
  SELECT coin_id, snapshot_time, source,
         coalesce(coin_id IS NOT NULL AND symbol IS NOT NULL AND price >= 0 AND market_cap >= 0
                  AND volume >= 0 AND snapshot_time IS NOT NULL AND source IS NOT NULL, false) AS ok
  FROM market_snapshots
), candle AS (
  SELECT symbol, timestamp, source,
         coalesce(symbol IS NOT NULL AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND volume >= 0
                  AND high >= low AND close BETWEEN low AND high AND timestamp IS NOT NULL
                  AND source IS NOT NULL, false) AS ok
  FROM candles
), reading AS (
  SELECT timestamp, source,
         coalesce(index_value BETWEEN 0 AND 100 AND classification IS NOT NULL AND timestamp IS NOT NULL
                  AND source IS NOT NULL, false) AS ok
  FROM sentiment_readings
), counted AS (
  SELECT 'market' AS batch, count(*) AS received, count(*) FILTER (ok) AS valid,
         count(DISTINCT (coin_id, snapshot_time, source)) FILTER (ok) AS inserted FROM market
  UNION ALL
  SELECT 'candles', count(*), count(*) FILTER (ok), count(DISTINCT (symbol, timestamp, source)) FILTER (ok) FROM candle
  UNION ALL
  SELECT 'sentiment', count(*), count(*) FILTER (ok), count(DISTINCT (timestamp, source)) FILTER (ok) FROM reading
)
SELECT batch, true AS is_valid, CAST([] AS VARCHAR[]) AS missing, received, received - valid AS rejected,
       valid - inserted AS repeated, inserted
FROM counted
