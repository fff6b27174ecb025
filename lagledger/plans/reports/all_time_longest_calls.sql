SELECT * FROM ${call_seconds} ORDER BY time_taken DESC, call_id LIMIT 5
