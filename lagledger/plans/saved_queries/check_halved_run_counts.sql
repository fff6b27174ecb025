WITH placed AS (
    SELECT *, max(time_of_exec + to_milliseconds(greatest(coalesce(time_to_finish, 0), 0))) OVER (
        PARTITION BY query_id, run_by ORDER BY time_of_exec
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS latest_end
    FROM query_audit
    WHERE query_id IS NOT NULL AND run_by IS NOT NULL AND time_of_exec IS NOT NULL
)
SELECT query_id, count(*) AS log_rows,
    (count(*) FILTER (query_sql NOT ILIKE '%limit 0, 101%') + 1) // 2 AS halved_runs,
    count(DISTINCT (run_by, time_of_exec))
        FILTER (latest_end IS NULL OR time_of_exec > latest_end + INTERVAL 1 SECOND) AS timed_runs
FROM placed
GROUP BY query_id
