-- Rows arriving from the start of the newest month on whose key the rows
-- stored before that instant lack; each side keeps its first writes.
WITH split AS (SELECT date_trunc('month', timezone('UTC', max("timestamp"))) AS t FROM candles),
valid AS (SELECT * FROM candles WHERE symbol IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND volume >= 0 AND high >= low AND close >= low AND close <= high),
firsts AS (
    SELECT * FROM (SELECT *, timezone('UTC', created_at) < (SELECT t FROM split) AS early,
        row_number() OVER (PARTITION BY timezone('UTC', created_at) < (SELECT t FROM split), symbol, "timestamp", source
                           ORDER BY created_at, close, volume, open, high, low) AS rn FROM valid)
    WHERE rn = 1),
s AS (SELECT * FROM firsts WHERE early),
b AS (SELECT * FROM firsts WHERE NOT early)
SELECT symbol, open, high, low, close, volume, "timestamp", source FROM b
WHERE NOT EXISTS (SELECT 1 FROM s WHERE b.symbol = s.symbol AND b."timestamp" = s."timestamp" AND b.source = s.source)
