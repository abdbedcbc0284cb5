-- One-row verdict: duplicates, NULL prices, negatives and stale coins; stale coins never fail.
WITH d AS (SELECT count(*) AS n FROM (SELECT coin_id, snapshot_time, source FROM market_snapshots
                                     GROUP BY ALL HAVING count(*) > 1)),
     r AS (SELECT count(*) FILTER (WHERE price IS NULL) AS nulls,
                  count(*) FILTER (WHERE price < 0 OR market_cap < 0 OR volume < 0) AS negs
           FROM market_snapshots),
     s AS (SELECT count(*) AS n FROM (
              SELECT DISTINCT coin_id FROM market_snapshots WHERE coin_id IS NOT NULL
              EXCEPT
              SELECT DISTINCT coin_id FROM market_snapshots
              WHERE snapshot_time >= (SELECT max(snapshot_time) FROM market_snapshots) - INTERVAL 2 HOUR))
SELECT CAST(d.n AS BIGINT) AS duplicate_rows, CAST(r.nulls AS BIGINT) AS null_prices,
       CAST(r.negs AS BIGINT) AS negative_values, CAST(s.n AS BIGINT) AS missing_snapshots,
       d.n = 0 AND r.nulls = 0 AND r.negs = 0 AS passed
FROM d, r, s
