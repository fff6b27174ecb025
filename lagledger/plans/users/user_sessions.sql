WITH events AS (
    SELECT *, (start <= lag(start) OVER (PARTITION BY user_id ORDER BY start) + INTERVAL 30 MINUTE) AS continues
    FROM (SELECT DISTINCT * FROM ${events_of_users})
), sessions AS (
    SELECT *,
        max(start) FILTER (continues IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY start) AS session_start
    FROM events
)
SELECT user_id, session_start, max(start) AS session_end, count(*) FILTER (is_call) AS calls,
    count(*) FILTER (NOT is_call) AS audit_rows
FROM sessions
GROUP BY ALL
