WITH statements AS (SELECT *, row_number() OVER () AS row_no FROM slow_log WHERE start_time IS NOT NULL)
SELECT start_time, db, query_time, audit_id, query_id, run_by, name
FROM statements
LEFT JOIN (FROM query_audit WHERE query_sql <> '') ON encode(query_sql) = sql_text
    AND time_of_exec BETWEEN start_time - INTERVAL 2 SECOND AND start_time + INTERVAL 2 SECOND
LEFT JOIN ${named_users} ON user_id = run_by
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY abs(epoch_us(time_of_exec) - epoch_us(start_time)), audit_id
) = 1
