SELECT CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_prices FROM market_snapshots
