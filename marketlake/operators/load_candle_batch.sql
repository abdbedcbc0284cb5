-- Valid candles, one per (symbol, timestamp, source): earliest created_at, then least close, then least volume.
SELECT symbol, open, high, low, close, volume, "timestamp", source FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, "timestamp", source
        ORDER BY created_at, close, volume, open, high, low) AS rn
    FROM candles
    WHERE symbol IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND volume IS NOT NULL AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0
      AND volume >= 0 AND high >= low AND close >= low AND close <= high)
WHERE rn = 1
