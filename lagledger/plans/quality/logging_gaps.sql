WITH starts (table_name, start) AS (
    SELECT 'query_audit', time_of_exec FROM query_audit
    UNION SELECT 'api_calls', call_start_time FROM api_calls
    UNION SELECT 'slow_log', start_time FROM slow_log
), neighbours AS (
    SELECT table_name, lag(start) OVER (PARTITION BY table_name ORDER BY start) AS gap_start, start AS gap_end
    FROM starts
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM neighbours
WHERE gap_end > gap_start + INTERVAL 1 HOUR
