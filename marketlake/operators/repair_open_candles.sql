WITH valid AS (
  SELECT * FROM candles
  WHERE symbol IS NOT NULL AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND volume >= 0
    AND high >= low AND close BETWEEN low AND high
), stored AS (
  SELECT * FROM valid QUALIFY row_number() OVER (
    PARTITION BY symbol, timestamp, source ORDER BY created_at, close, volume, open, high, low) = 1
), final AS (
  SELECT * FROM valid QUALIFY row_number() OVER (
    PARTITION BY symbol, timestamp, source
    ORDER BY created_at DESC, volume DESC, close DESC, high DESC, low DESC, open DESC) = 1
)
SELECT f.symbol, f.timestamp, f.source, f.open, f.high, f.low, f.close, f.volume,
       s.close AS stored_close, s.volume AS stored_volume
FROM final f JOIN stored s USING (symbol, timestamp, source)
WHERE (f.open, f.high, f.low, f.close, f.volume) <> (s.open, s.high, s.low, s.close, s.volume)
