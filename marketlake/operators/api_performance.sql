-- Per API over 7 days before the newest request; means and rates half up.
WITH rows AS (
    SELECT * FROM request_logs
    WHERE "timestamp" >= (SELECT max("timestamp") FROM request_logs) - INTERVAL 7 DAY),
agg AS (
    SELECT api_name, count(*) AS total, count(*) FILTER (WHERE status = 'success') AS ok,
        count(*) FILTER (WHERE status = 'failed') AS bad,
        sum(CAST(duration * 10000 AS HUGEINT)) AS s, count(duration) AS n,
        max(duration) AS mx
    FROM rows GROUP BY api_name)
SELECT api_name, CAST(total AS BIGINT) AS total_calls, CAST(ok AS BIGINT) AS successful_calls,
    CAST(bad AS BIGINT) AS failed_calls,
    CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + 10 * n) // (20 * n)) AS DECIMAL(38,0))
         * 0.001 AS DECIMAL(10,3)) END AS avg_duration_sec,
    CAST(mx AS DECIMAL(10,3)) AS max_duration_sec,
    CAST(CAST((2 * ok * 1000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(4,1))
        AS success_rate_pct
FROM agg ORDER BY api_name
