-- Keys held by two or more rows; NULL coin ids group together.
SELECT CAST(count(*) AS BIGINT) AS duplicate_keys FROM (
    SELECT coin_id, snapshot_time, source FROM market_snapshots
    GROUP BY ALL HAVING count(*) > 1)
