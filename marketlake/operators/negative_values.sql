-- Rows with any negative price, cap or volume, counted once each.
SELECT CAST(count(*) FILTER (WHERE price < 0 OR market_cap < 0 OR volume < 0) AS BIGINT)
       AS negative_values
FROM market_snapshots
