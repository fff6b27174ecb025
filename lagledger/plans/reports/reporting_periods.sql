SELECT DISTINCT time_of_exec::DATE + 1 AS as_of, time_of_exec::DATE + TIME '00:00:00' AS first_time,
    time_of_exec::DATE + TIME '23:59:59' AS last_time
FROM query_audit
WHERE time_of_exec IS NOT NULL
