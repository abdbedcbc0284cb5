-- Rows kept and removed per log table with a 90-day retention before the
-- newest log record of either table.
WITH clock AS (
    SELECT greatest((SELECT max(run_time) FROM run_logs), (SELECT max("timestamp") FROM request_logs))
        - INTERVAL 90 DAY AS cutoff)
SELECT 'run_logs' AS "table",
    CAST(count(*) FILTER (WHERE run_time >= (SELECT cutoff FROM clock)) AS BIGINT) AS kept,
    CAST(count(*) FILTER (WHERE run_time < (SELECT cutoff FROM clock)) AS BIGINT) AS removed
FROM run_logs
UNION ALL
SELECT 'request_logs',
    CAST(count(*) FILTER (WHERE "timestamp" >= (SELECT cutoff FROM clock)) AS BIGINT),
    CAST(count(*) FILTER (WHERE "timestamp" < (SELECT cutoff FROM clock)) AS BIGINT)
FROM request_logs
