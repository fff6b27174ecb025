SELECT * FROM (
    SELECT false AS is_call, audit_id AS row_id, run_by AS user_id, time_of_exec AS start, query_id,
        time_to_finish, false AS unfinished
    FROM query_audit
    UNION ALL
    SELECT true, call_id, user_id, call_start_time, NULL, NULL, call_end_time IS NULL FROM api_calls
)
WHERE user_id IS NOT NULL AND start IS NOT NULL
