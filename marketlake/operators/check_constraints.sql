-- Rows of each incoming table that would violate a stored-layer constraint.
WITH m AS (SELECT * FROM market_snapshots), c AS (SELECT * FROM candles),
s AS (SELECT * FROM sentiment_readings)
SELECT 'market_snapshots' AS "table", k AS "constraint", CAST(v AS BIGINT) AS violations FROM (
    SELECT 'not_null:coin_id' AS k, count(*) FILTER (WHERE coin_id IS NULL) AS v FROM m
    UNION ALL SELECT 'not_null:symbol', count(*) FILTER (WHERE symbol IS NULL) FROM m
    UNION ALL SELECT 'not_null:price', count(*) FILTER (WHERE price IS NULL) FROM m
    UNION ALL SELECT 'not_null:snapshot_time', count(*) FILTER (WHERE snapshot_time IS NULL) FROM m
    UNION ALL SELECT 'not_null:source', count(*) FILTER (WHERE source IS NULL) FROM m
    UNION ALL SELECT 'non_negative:price', count(*) FILTER (WHERE price < 0) FROM m
    UNION ALL SELECT 'non_negative:market_cap', count(*) FILTER (WHERE market_cap < 0) FROM m
    UNION ALL SELECT 'non_negative:volume', count(*) FILTER (WHERE volume < 0) FROM m
    UNION ALL SELECT 'key_unique:key', (SELECT count(*) FROM m)
        - (SELECT count(*) FROM (SELECT DISTINCT coin_id, snapshot_time, source FROM m)))
UNION ALL
SELECT 'candles', k, CAST(v AS BIGINT) FROM (
    SELECT 'not_null:symbol' AS k, count(*) FILTER (WHERE symbol IS NULL) AS v FROM c
    UNION ALL SELECT 'not_null:open', count(*) FILTER (WHERE open IS NULL) FROM c
    UNION ALL SELECT 'not_null:high', count(*) FILTER (WHERE high IS NULL) FROM c
    UNION ALL SELECT 'not_null:low', count(*) FILTER (WHERE low IS NULL) FROM c
    UNION ALL SELECT 'not_null:close', count(*) FILTER (WHERE close IS NULL) FROM c
    UNION ALL SELECT 'not_null:volume', count(*) FILTER (WHERE volume IS NULL) FROM c
    UNION ALL SELECT 'not_null:timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM c
    UNION ALL SELECT 'not_null:source', count(*) FILTER (WHERE source IS NULL) FROM c
    UNION ALL SELECT 'non_negative:open', count(*) FILTER (WHERE open < 0) FROM c
    UNION ALL SELECT 'non_negative:high', count(*) FILTER (WHERE high < 0) FROM c
    UNION ALL SELECT 'non_negative:low', count(*) FILTER (WHERE low < 0) FROM c
    UNION ALL SELECT 'non_negative:close', count(*) FILTER (WHERE close < 0) FROM c
    UNION ALL SELECT 'non_negative:volume', count(*) FILTER (WHERE volume < 0) FROM c
    UNION ALL SELECT 'key_unique:key', (SELECT count(*) FROM c)
        - (SELECT count(*) FROM (SELECT DISTINCT symbol, "timestamp", source FROM c)))
UNION ALL
SELECT 'sentiment_readings', k, CAST(v AS BIGINT) FROM (
    SELECT 'not_null:index_value' AS k, count(*) FILTER (WHERE index_value IS NULL) AS v FROM s
    UNION ALL SELECT 'not_null:classification', count(*) FILTER (WHERE classification IS NULL) FROM s
    UNION ALL SELECT 'not_null:timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM s
    UNION ALL SELECT 'not_null:source', count(*) FILTER (WHERE source IS NULL) FROM s
    UNION ALL SELECT 'range:index_value', count(*) FILTER (WHERE index_value < 0 OR index_value > 100) FROM s
    UNION ALL SELECT 'key_unique:key', (SELECT count(*) FROM s)
        - (SELECT count(*) FROM (SELECT DISTINCT "timestamp", source FROM s)))
UNION ALL
SELECT 'run_logs', 'allowed:status',
    CAST(count(*) FILTER (WHERE status NOT IN ('success', 'failed', 'skipped')) AS BIGINT) FROM run_logs
UNION ALL
SELECT 'request_logs', 'allowed:status',
    CAST(count(*) FILTER (WHERE status NOT IN ('success', 'failed')) AS BIGINT) FROM request_logs
