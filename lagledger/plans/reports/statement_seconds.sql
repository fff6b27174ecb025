SELECT start_time, db, query_time, query_time // 1000000 AS time_taken FROM slow_log
