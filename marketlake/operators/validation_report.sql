-- Rows breaking each rule per batch, spike warnings, and rejected-row totals.
WITH m AS (
    SELECT *, (coin_id IS NULL OR symbol IS NULL OR price IS NULL OR market_cap IS NULL
               OR volume IS NULL OR price < 0 OR market_cap < 0 OR volume < 0) IS TRUE AS bad
    FROM market_snapshots),
c AS (
    SELECT *, (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
               OR open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0 OR high < low
               OR close < low OR close > high) IS TRUE AS bad
    FROM candles),
s AS (SELECT *, (index_value IS NULL OR index_value < 0 OR index_value > 100) IS TRUE AS bad
      FROM sentiment_readings),
counts AS (
    SELECT 'market' AS batch, 'coin_id_null' AS rule, 'error' AS severity, count(*) FILTER (WHERE coin_id IS NULL) AS n FROM m
    UNION ALL SELECT 'market', 'symbol_null', 'error', count(*) FILTER (WHERE symbol IS NULL) FROM m
    UNION ALL SELECT 'market', 'price_null', 'error', count(*) FILTER (WHERE price IS NULL) FROM m
    UNION ALL SELECT 'market', 'market_cap_null', 'error', count(*) FILTER (WHERE market_cap IS NULL) FROM m
    UNION ALL SELECT 'market', 'volume_null', 'error', count(*) FILTER (WHERE volume IS NULL) FROM m
    UNION ALL SELECT 'market', 'price_negative', 'error', count(*) FILTER (WHERE price < 0) FROM m
    UNION ALL SELECT 'market', 'market_cap_negative', 'error', count(*) FILTER (WHERE market_cap < 0) FROM m
    UNION ALL SELECT 'market', 'volume_negative', 'error', count(*) FILTER (WHERE volume < 0) FROM m
    UNION ALL SELECT 'market', 'price_spike', 'warning', count(*) FILTER (WHERE abs(price_change_24h) > 50) FROM m
    UNION ALL SELECT 'candles', 'open_null', 'error', count(*) FILTER (WHERE open IS NULL) FROM c
    UNION ALL SELECT 'candles', 'high_null', 'error', count(*) FILTER (WHERE high IS NULL) FROM c
    UNION ALL SELECT 'candles', 'low_null', 'error', count(*) FILTER (WHERE low IS NULL) FROM c
    UNION ALL SELECT 'candles', 'close_null', 'error', count(*) FILTER (WHERE close IS NULL) FROM c
    UNION ALL SELECT 'candles', 'volume_null', 'error', count(*) FILTER (WHERE volume IS NULL) FROM c
    UNION ALL SELECT 'candles', 'open_negative', 'error', count(*) FILTER (WHERE open < 0) FROM c
    UNION ALL SELECT 'candles', 'high_negative', 'error', count(*) FILTER (WHERE high < 0) FROM c
    UNION ALL SELECT 'candles', 'low_negative', 'error', count(*) FILTER (WHERE low < 0) FROM c
    UNION ALL SELECT 'candles', 'close_negative', 'error', count(*) FILTER (WHERE close < 0) FROM c
    UNION ALL SELECT 'candles', 'volume_negative', 'error', count(*) FILTER (WHERE volume < 0) FROM c
    UNION ALL SELECT 'candles', 'high_below_low', 'error', count(*) FILTER (WHERE high < low) FROM c
    UNION ALL SELECT 'candles', 'close_out_of_range', 'error', count(*) FILTER (WHERE close < low OR close > high) FROM c
    UNION ALL SELECT 'sentiment', 'index_null', 'error', count(*) FILTER (WHERE index_value IS NULL) FROM s
    UNION ALL SELECT 'sentiment', 'index_out_of_range', 'error', count(*) FILTER (WHERE index_value < 0 OR index_value > 100) FROM s)
SELECT batch, rule, severity, CAST(n AS BIGINT) AS "rows" FROM counts WHERE n > 0
UNION ALL SELECT 'market', 'rejected', 'error', CAST(count(*) FILTER (WHERE bad) AS BIGINT) FROM m
UNION ALL SELECT 'candles', 'rejected', 'error', CAST(count(*) FILTER (WHERE bad) AS BIGINT) FROM c
UNION ALL SELECT 'sentiment', 'rejected', 'error', CAST(count(*) FILTER (WHERE bad) AS BIGINT) FROM s
