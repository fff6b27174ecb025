WITH calls AS (
    SELECT *, call_start_time::DATE AS report_date,
        (epoch_us(call_end_time) - epoch_us(call_start_time)) // 1000000 AS time_taken
    FROM api_calls
    JOIN ${named_users} USING (user_id)
    WHERE call_start_time::TIME <= TIME '23:59:59'
)
SELECT report_date,
    (row_number() OVER (
        PARTITION BY report_date ORDER BY time_taken DESC, call_start_time, name, method, url, call_end_time
    ))::INT AS rank,
    name, method, call_start_time, call_end_time, url, time_taken
FROM calls
QUALIFY rank <= 5
