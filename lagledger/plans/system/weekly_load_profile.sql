WITH work (table_name, start, query_time) AS (
    SELECT 'slow_log', start_time, query_time FROM slow_log
    UNION ALL SELECT 'query_audit', time_of_exec, NULL FROM query_audit
    UNION ALL SELECT 'api_calls', call_start_time, NULL FROM api_calls
), hours AS (
    SELECT (n // 24 + 1)::INT AS day_of_week, (n % 24)::INT AS log_hour FROM range(168) numbers (n)
)
SELECT day_of_week, log_hour, count(*) FILTER (table_name = 'query_audit') AS audit_rows,
    count(*) FILTER (table_name = 'api_calls') AS calls,
    count(*) FILTER (table_name = 'slow_log') AS slow_statements,
    coalesce(sum(query_time) FILTER (query_time > 0), 0)::BIGINT AS slow_us
FROM hours
LEFT JOIN work ON isodow(start) = day_of_week AND hour(start) = log_hour
GROUP BY ALL
