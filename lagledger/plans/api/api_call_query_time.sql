WITH owned AS (
    SELECT call_id, user_id, call_ms, time_to_finish
    FROM query_audit
    JOIN ${timed_api_calls} ON user_id = run_by AND time_of_exec BETWEEN call_start_time AND call_end_time
    QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY call_start_time DESC, call_id) = 1
)
SELECT call_id, user_id, call_ms, count(*) AS audit_rows,
    coalesce(sum(time_to_finish) FILTER (time_to_finish > 0), 0)::BIGINT AS query_ms
FROM owned
GROUP BY ALL
