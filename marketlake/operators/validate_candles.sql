-- Every candle with the rules it breaks, in rule order.
SELECT *, len(failed_rules) = 0 AS is_valid FROM (
    SELECT *, list_filter([
        CASE WHEN open IS NULL THEN 'open_null' END,
        CASE WHEN high IS NULL THEN 'high_null' END,
        CASE WHEN low IS NULL THEN 'low_null' END,
        CASE WHEN close IS NULL THEN 'close_null' END,
        CASE WHEN volume IS NULL THEN 'volume_null' END,
        CASE WHEN open < 0 THEN 'open_negative' END,
        CASE WHEN high < 0 THEN 'high_negative' END,
        CASE WHEN low < 0 THEN 'low_negative' END,
        CASE WHEN close < 0 THEN 'close_negative' END,
        CASE WHEN volume < 0 THEN 'volume_negative' END,
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN close < low OR close > high THEN 'close_out_of_range' END], lambda x: x IS NOT NULL)
        AS failed_rules
    FROM candles)
