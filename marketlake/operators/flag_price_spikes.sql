-- Rows whose absolute 24h change is strictly above 50 percent.
SELECT coin_id, symbol, snapshot_time, source, price_change_24h
FROM market_snapshots WHERE abs(price_change_24h) > 50
