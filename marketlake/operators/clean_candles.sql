-- Candles with symbol, close and volume, stamped with the newest candle time.
SELECT *, (SELECT max("timestamp") FROM candles) AS processed_time
FROM candles WHERE symbol IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
