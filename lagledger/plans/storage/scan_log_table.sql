WITH stored (table_name, start) AS (
    SELECT 'query_audit', time_of_exec FROM query_audit
    UNION ALL SELECT 'api_calls', call_start_time FROM api_calls
    UNION ALL SELECT 'slow_log', start_time FROM slow_log
    UNION ALL SELECT 'users', NULL FROM users
    UNION ALL SELECT 'saved_queries', NULL FROM saved_queries
)
SELECT table_name, start::DATE AS log_date, count(*) AS row_count, min(start) AS first_time,
    max(start) AS last_time
FROM stored
GROUP BY ALL
