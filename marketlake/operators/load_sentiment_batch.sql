-- Valid readings (0..100), one per (timestamp, source): earliest created_at, then least value.
WITH sfirsts AS (
    SELECT index_value, classification, "timestamp", source FROM (
        SELECT *, row_number() OVER (
            PARTITION BY "timestamp", source
            ORDER BY created_at, index_value, classification NULLS FIRST) AS rn
        FROM sentiment_readings
        WHERE index_value IS NOT NULL AND index_value BETWEEN 0 AND 100)
    WHERE rn = 1)
SELECT * FROM sfirsts
