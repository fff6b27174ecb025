WITH backups AS (
    SELECT start_time, start_time + to_microseconds(query_time) AS end_time
    FROM ${decoded_slow_log}
    WHERE query LIKE '%SQL_NO_CACHE%'
), calls AS (
    SELECT call_start_time::DATE AS log_date, call_ms,
        EXISTS (FROM backups WHERE start_time <= call_start_time AND call_start_time < end_time) AS during_backup
    FROM ${timed_api_calls}
)
SELECT log_date, during_backup, count(*) AS calls, avg(call_ms) AS mean_ms,
    list(call_ms ORDER BY call_ms)[(count(*) + 1) // 2] AS median_ms
FROM calls
GROUP BY log_date, during_backup
