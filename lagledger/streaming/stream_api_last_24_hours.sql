WITH windowed AS (
    SELECT method, (epoch_us(call_end_time) - epoch_us(call_start_time)) // 1000000 AS call_seconds,
        date_trunc('hour', call_start_time) - to_hours(unnest(range(24))) AS window_start
    FROM api_calls
    WHERE call_start_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, method, count(*) AS calls,
    count(*) FILTER (call_seconds >= 10) AS slow_calls, max(call_seconds) AS longest_seconds
FROM windowed
GROUP BY ALL
