-- Known coins without a snapshot in the two hours before the newest snapshot.
SELECT CAST(count(*) AS BIGINT) AS missing_snapshots FROM (
    SELECT DISTINCT coin_id FROM market_snapshots WHERE coin_id IS NOT NULL
    EXCEPT
    SELECT DISTINCT coin_id FROM market_snapshots
    WHERE snapshot_time >= (SELECT max(snapshot_time) FROM market_snapshots) - INTERVAL 2 HOUR)
