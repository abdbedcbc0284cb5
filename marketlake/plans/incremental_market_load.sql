-- Rows arriving from the start of the newest month on whose key the rows
-- stored before that instant lack; each side keeps its first writes.
WITH split AS (SELECT date_trunc('month', timezone('UTC', max(snapshot_time))) AS t FROM market_snapshots),
valid AS (SELECT * FROM market_snapshots WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND market_cap IS NOT NULL AND volume IS NOT NULL AND price >= 0 AND market_cap >= 0 AND volume >= 0),
firsts AS (
    SELECT * FROM (SELECT *, timezone('UTC', created_at) < (SELECT t FROM split) AS early,
        row_number() OVER (PARTITION BY timezone('UTC', created_at) < (SELECT t FROM split), coin_id, snapshot_time, source
                           ORDER BY created_at, price, symbol NULLS FIRST, name NULLS FIRST, market_cap, volume, circulating_supply NULLS FIRST, price_change_24h NULLS FIRST, price_change_7d NULLS FIRST, price_change_30d NULLS FIRST) AS rn FROM valid)
    WHERE rn = 1),
s AS (SELECT * FROM firsts WHERE early),
b AS (SELECT * FROM firsts WHERE NOT early)
SELECT coin_id, symbol, name, price, market_cap, volume, circulating_supply, price_change_24h, price_change_7d, price_change_30d, snapshot_time, source FROM b
WHERE NOT EXISTS (SELECT 1 FROM s WHERE b.coin_id = s.coin_id AND b.snapshot_time = s.snapshot_time AND b.source = s.source)
