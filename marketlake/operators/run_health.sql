-- Daily audit rows over 30 days before the newest run; mean seconds half up
-- to 2 places by integer division of the sum in units of 1e-4.
WITH rows AS (
    SELECT *, CAST(timezone('UTC', run_time) AS DATE) AS d FROM run_logs
    WHERE run_time >= (SELECT max(run_time) FROM run_logs) - INTERVAL 30 DAY),
daily AS (
    SELECT d, count(*) AS total, count(*) FILTER (WHERE status = 'success') AS ok,
        count(*) FILTER (WHERE status = 'failed') AS bad,
        sum(CAST(execution_time * 10000 AS HUGEINT)) AS s, count(execution_time) AS n,
        sum(rows_processed) AS rp, sum(rows_rejected) AS rr
    FROM rows GROUP BY d)
SELECT d AS snapshot_date, CAST(total AS INTEGER) AS total_runs,
    CAST(ok AS INTEGER) AS successful_runs, CAST(bad AS INTEGER) AS failed_runs,
    CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)) AS DECIMAL(38,0))
         * 0.01 AS DECIMAL(10,2)) END AS avg_execution_time,
    CAST(rp AS BIGINT) AS total_rows_processed, CAST(rr AS BIGINT) AS total_rows_rejected
FROM daily
