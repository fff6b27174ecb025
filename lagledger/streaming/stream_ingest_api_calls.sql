SELECT DISTINCT call_id, call_start_time::DATE AS log_date, user_id, method, url, call_start_time, call_end_time
FROM api_calls
WHERE call_start_time IS NOT NULL
