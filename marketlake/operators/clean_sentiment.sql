-- Readings with a value and a time, stamped with the newest reading time.
SELECT *, (SELECT max("timestamp") FROM sentiment_readings) AS processed_time
FROM sentiment_readings WHERE index_value IS NOT NULL AND "timestamp" IS NOT NULL
