-- Rows arriving from the start of the newest month on whose key the rows
-- stored before that instant lack; each side keeps its first writes.
WITH split AS (SELECT date_trunc('month', timezone('UTC', max("timestamp"))) AS t FROM sentiment_readings),
valid AS (SELECT * FROM sentiment_readings WHERE index_value IS NOT NULL AND index_value BETWEEN 0 AND 100 AND "timestamp" IS NOT NULL),
firsts AS (
    SELECT * FROM (SELECT *, timezone('UTC', created_at) < (SELECT t FROM split) AS early,
        row_number() OVER (PARTITION BY timezone('UTC', created_at) < (SELECT t FROM split), "timestamp", source
                           ORDER BY created_at, index_value, classification NULLS FIRST) AS rn FROM valid)
    WHERE rn = 1),
s AS (SELECT * FROM firsts WHERE early),
b AS (SELECT * FROM firsts WHERE NOT early)
SELECT index_value, classification, "timestamp", source FROM b
WHERE NOT EXISTS (SELECT 1 FROM s WHERE b."timestamp" = s."timestamp" AND b.source = s.source)
