WITH sent AS (SELECT DISTINCT * FROM query_audit)
SELECT rerun.audit_id, rerun.run_by, rerun.query_id, rerun.time_of_exec, count(*) AS still_running,
    min(running.time_of_exec) AS oldest_start
FROM sent rerun
JOIN sent running ON running.run_by = rerun.run_by AND running.query_sql = rerun.query_sql
    AND running.time_of_exec < rerun.time_of_exec
    AND rerun.time_of_exec < running.time_of_exec + to_milliseconds(running.time_to_finish)
GROUP BY ALL
