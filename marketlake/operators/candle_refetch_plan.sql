-- Lists every expected hour and numbers the missing ones; unbroken runs share "hour minus number".
WITH valid AS (
  SELECT symbol, timestamp FROM candles
  WHERE symbol IS NOT NULL AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND volume >= 0
    AND high >= low AND close BETWEEN low AND high
), expected AS (
  SELECT pair, unnest(generate_series(date_trunc('hour', min(added_at)),
                                      date_trunc('hour', (SELECT max(timestamp) FROM valid)), INTERVAL 1 HOUR)) AS hour
  FROM watchlist WHERE pair IS NOT NULL GROUP BY pair
), missing AS (
  SELECT pair, hour, hour - to_hours(row_number() OVER (PARTITION BY pair ORDER BY hour)) AS run
  FROM expected e
  WHERE NOT EXISTS (FROM valid v WHERE v.symbol = e.pair AND date_trunc('hour', v.timestamp) = e.hour)
)
SELECT pair, min(hour) AS gap_start, max(hour) AS gap_end, count(*) AS hours, (count(*) + 23) // 24 AS requests
FROM missing GROUP BY pair, run
