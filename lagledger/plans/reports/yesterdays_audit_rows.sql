SELECT * FROM query_audit WHERE time_of_exec BETWEEN '2024-01-15 00:00:00' AND '2024-01-15 23:59:59'
