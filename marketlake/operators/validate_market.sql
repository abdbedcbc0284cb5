-- Every market row with the rules it breaks, in rule order.
SELECT *, len(failed_rules) = 0 AS is_valid FROM (
    SELECT *, list_filter([
        CASE WHEN coin_id IS NULL THEN 'coin_id_null' END,
        CASE WHEN symbol IS NULL THEN 'symbol_null' END,
        CASE WHEN price IS NULL THEN 'price_null' END,
        CASE WHEN market_cap IS NULL THEN 'market_cap_null' END,
        CASE WHEN volume IS NULL THEN 'volume_null' END,
        CASE WHEN price < 0 THEN 'price_negative' END,
        CASE WHEN market_cap < 0 THEN 'market_cap_negative' END,
        CASE WHEN volume < 0 THEN 'volume_negative' END], lambda x: x IS NOT NULL) AS failed_rules
    FROM market_snapshots)
