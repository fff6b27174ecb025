SELECT DISTINCT call_id, name, method, url,
    strftime(call_start_time, '%d %b %Y %H:%M:%S') AS started,
    strftime(call_end_time, '%d %b %Y %H:%M:%S') AS ended,
    (epoch_us(call_end_time) - epoch_us(call_start_time)) // 1000000 AS time_taken
FROM api_calls
JOIN ${named_users} USING (user_id)
