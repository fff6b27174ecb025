SELECT start_time, query_time, db, lock_time, rows_sent, rows_examined FROM ${application_statements}
