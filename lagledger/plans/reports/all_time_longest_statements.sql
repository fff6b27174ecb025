SELECT start_time, db, time_taken FROM ${statement_seconds} ORDER BY query_time DESC, start_time, db LIMIT 5
