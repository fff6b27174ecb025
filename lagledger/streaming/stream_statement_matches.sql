SELECT start_time, db, query_time, audit_id, query_id, run_by
FROM slow_log
JOIN query_audit ON encode(query_sql) = sql_text AND query_sql <> ''
    AND time_of_exec BETWEEN start_time - INTERVAL 2 SECOND AND start_time + INTERVAL 2 SECOND
