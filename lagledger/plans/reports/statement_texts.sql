SELECT start_time, db, query FROM ${decoded_slow_log}
