-- Market rows with coin, price and cap, stamped with the newest snapshot time.
SELECT coin_id, symbol, name, price, market_cap, volume, circulating_supply,
       price_change_24h, price_change_7d, price_change_30d, snapshot_time, source,
       (SELECT max(snapshot_time) FROM market_snapshots) AS processed_time
FROM market_snapshots
WHERE coin_id IS NOT NULL AND price IS NOT NULL AND market_cap IS NOT NULL
