WITH RECURSIVE slow AS (
    SELECT DISTINCT audit_id, query_id, title, time_of_exec, time_to_finish
    FROM ${counted_audit_rows}
    JOIN saved_queries USING (query_id)
    WHERE time_of_exec IS NOT NULL AND time_to_finish >= 60000
), alerts AS (
    SELECT query_id, min(time_of_exec) AS raised_at FROM slow GROUP BY query_id
    UNION ALL
    SELECT query_id, min(time_of_exec)
    FROM alerts
    JOIN slow USING (query_id)
    WHERE time_of_exec >= raised_at + INTERVAL 1 HOUR
    GROUP BY query_id
)
SELECT slow.*, count(*) OVER (PARTITION BY slow.query_id, raised_at) - 1 AS suppressed
FROM slow
ASOF JOIN alerts ON alerts.query_id = slow.query_id AND time_of_exec >= raised_at
QUALIFY row_number() OVER (PARTITION BY slow.query_id, raised_at ORDER BY time_of_exec, audit_id) = 1
