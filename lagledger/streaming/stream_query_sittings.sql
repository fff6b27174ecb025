WITH placed AS (
    SELECT *, time_of_exec <= lag(time_of_exec) OVER (PARTITION BY run_by ORDER BY time_of_exec)
        + INTERVAL 10 MINUTE AS continues
    FROM query_audit
    WHERE run_by IS NOT NULL AND time_of_exec IS NOT NULL
), sittings AS (
    SELECT *, max(time_of_exec) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY run_by ORDER BY time_of_exec) AS first_time
    FROM placed
)
SELECT run_by, first_time, max(time_of_exec) AS last_time, count(*) AS log_rows,
    coalesce(sum(time_to_finish) FILTER (time_to_finish > 0), 0)::BIGINT AS total_ms
FROM sittings
GROUP BY ALL
