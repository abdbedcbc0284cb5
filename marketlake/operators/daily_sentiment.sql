-- Daily mean, min and max index over 90 days before the newest reading,
-- labelled from the exact mean s / n.
WITH sfirsts AS (
    SELECT index_value, classification, "timestamp", source FROM (
        SELECT *, row_number() OVER (
            PARTITION BY "timestamp", source
            ORDER BY created_at, index_value, classification NULLS FIRST) AS rn
        FROM sentiment_readings
        WHERE index_value IS NOT NULL AND index_value BETWEEN 0 AND 100)
    WHERE rn = 1),
rows AS (
    SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM sfirsts
    WHERE "timestamp" >= (SELECT max("timestamp") FROM sentiment_readings) - INTERVAL 90 DAY),
daily AS (
    SELECT d, sum(CAST(index_value AS BIGINT)) AS s, count(*) AS n,
           min(index_value) AS min_index, max(index_value) AS max_index
    FROM rows GROUP BY d)
SELECT d AS snapshot_date,
    CAST((2 * s + n) // (2 * n) AS DECIMAL(5,2)) AS avg_index,
    CASE WHEN s <= 25 * n THEN 'Extreme Fear' WHEN s <= 45 * n THEN 'Fear'
         WHEN s <= 55 * n THEN 'Neutral' WHEN s <= 75 * n THEN 'Greed'
         ELSE 'Extreme Greed' END AS classification,
    min_index, max_index
FROM daily
