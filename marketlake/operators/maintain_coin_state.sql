WITH accepted AS (
  SELECT * FROM market_snapshots
  WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND price >= 0 AND market_cap >= 0 AND volume >= 0
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_time, source ORDER BY created_at, price) = 1
), latest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_time DESC, source DESC) = 1
), changed AS (
  SELECT * FROM accepted WHERE price_change_24h IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_time DESC, source DESC) = 1
)
SELECT l.coin_id, l.symbol, l.name, l.price, l.market_cap, l.volume, l.snapshot_time, l.source,
       c.snapshot_time AS change_time, c.source AS change_source, c.symbol AS change_symbol, c.name AS change_name,
       c.price AS change_price, c.market_cap AS change_market_cap, c.volume AS change_volume, c.price_change_24h
FROM latest l LEFT JOIN changed c USING (coin_id)
