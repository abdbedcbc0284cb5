-- Required columns each landed batch lacks, from the catalog of the views.
WITH required AS (
    SELECT 'market' AS batch, 'market_snapshots' AS tbl,
        ['coin_id', 'symbol', 'price', 'market_cap', 'volume', 'snapshot_time', 'source'] AS cols
    UNION ALL SELECT 'candles', 'candles',
        ['symbol', 'open', 'high', 'low', 'close', 'volume', 'timestamp', 'source']
    UNION ALL SELECT 'sentiment', 'sentiment_readings',
        ['index_value', 'classification', 'timestamp', 'source']),
present AS (
    SELECT table_name, list(column_name) AS cols FROM information_schema.columns GROUP BY table_name)
SELECT r.batch, len(list_filter(r.cols, lambda c: NOT list_contains(coalesce(p.cols, []), c))) = 0
        AND len(coalesce(p.cols, [])) > 0 AS is_valid,
    list_filter(r.cols, lambda c: NOT list_contains(coalesce(p.cols, []), c)) AS missing
FROM required r LEFT JOIN present p ON p.table_name = r.tbl
