SELECT call_id, call_start_time, call_end_time,
    (epoch_us(call_end_time) - epoch_us(call_start_time)) // 1000000 AS time_taken
FROM api_calls
