WITH starts AS (
    SELECT run_by, query_id, time_of_exec AS start, count(*) AS log_rows,
        sum(greatest(coalesce(time_to_finish, 0), 0)) AS total_ms,
        time_of_exec + to_milliseconds(max(greatest(coalesce(time_to_finish, 0), 0))) AS finish
    FROM query_audit
    WHERE query_id IS NOT NULL AND run_by IS NOT NULL AND time_of_exec IS NOT NULL
    GROUP BY run_by, query_id, time_of_exec
), opened AS (
    SELECT *, coalesce(start > INTERVAL 1 SECOND + max(finish) OVER (
        PARTITION BY run_by, query_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM starts
), runs AS (
    SELECT run_by, query_id, run_no, min(start) AS start, sum(log_rows) AS log_rows, sum(total_ms) AS total_ms
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_by, query_id ORDER BY start) AS run_no FROM opened)
    GROUP BY ALL
), gaps AS (
    SELECT run_by, query_id, run_no,
        epoch_us(start) - epoch_us(lag(start) OVER (PARTITION BY run_by, query_id ORDER BY start)) AS gap
    FROM runs
    QUALIFY gap IS NOT NULL
), breaks AS (
    SELECT *, abs(gap - lag(gap) OVER (PARTITION BY run_by, query_id ORDER BY run_no)) > 2000000 AS breaks FROM gaps
), series AS (
    SELECT run_by, query_id, min(run_no) - 1 AS first_no, max(run_no) AS last_no, avg(gap) / 1e6 AS period_seconds
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY run_by, query_id ORDER BY run_no) AS n FROM breaks)
    GROUP BY run_by, query_id, n
)
SELECT run_by, query_id, min(start) AS first_run, max(start) AS last_run, count(*) AS runs, period_seconds,
    sum(log_rows)::BIGINT AS log_rows, sum(total_ms)::BIGINT AS total_ms
FROM series
JOIN runs USING (run_by, query_id)
WHERE run_no BETWEEN first_no AND last_no
GROUP BY run_by, query_id, first_no, period_seconds
HAVING count(*) >= 6
