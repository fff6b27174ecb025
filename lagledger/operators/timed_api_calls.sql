SELECT *, (epoch_us(call_end_time) - epoch_us(call_start_time)) // 1000 AS call_ms
FROM api_calls
WHERE call_end_time >= call_start_time
