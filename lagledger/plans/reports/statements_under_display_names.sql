SELECT start_time AS "Start Time", query AS "Query", query_time // 1000000 AS "Time Taken", db AS "Database"
FROM ${decoded_slow_log}
