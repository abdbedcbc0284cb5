-- Per day and stage over 7 days before the newest run.
WITH rows AS (
    SELECT *, CAST(timezone('UTC', run_time) AS DATE) AS d FROM run_logs
    WHERE run_time >= (SELECT max(run_time) FROM run_logs) - INTERVAL 7 DAY),
agg AS (
    SELECT d, stage, count(*) AS total, sum(rows_processed) AS rp, sum(rows_rejected) AS rr,
        sum(CAST(execution_time * 10000 AS HUGEINT)) AS s, count(execution_time) AS n,
        count(*) FILTER (WHERE status = 'success') AS ok,
        count(*) FILTER (WHERE status = 'failed') AS bad
    FROM rows GROUP BY d, stage)
SELECT d AS run_date, stage, CAST(total AS BIGINT) AS total_runs, CAST(rp AS BIGINT) AS total_rows,
    CAST(rr AS BIGINT) AS rejected_rows,
    CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)) AS DECIMAL(38,0))
         * 0.01 AS DECIMAL(10,2)) END AS avg_exec_seconds,
    CAST(ok AS BIGINT) AS successes, CAST(bad AS BIGINT) AS failures
FROM agg ORDER BY run_date DESC, stage
