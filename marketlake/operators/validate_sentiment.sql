-- Every reading with the rules it breaks.
SELECT *, len(failed_rules) = 0 AS is_valid FROM (
    SELECT *, list_filter([
        CASE WHEN index_value IS NULL THEN 'index_null' END,
        CASE WHEN index_value < 0 OR index_value > 100 THEN 'index_out_of_range' END],
        lambda x: x IS NOT NULL) AS failed_rules
    FROM sentiment_readings)
