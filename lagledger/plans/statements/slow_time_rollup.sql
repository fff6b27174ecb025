SELECT CASE grouping(db, log_date, log_hour)
        WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'db' ELSE 'all'
    END AS level,
    db, log_date, log_hour, count(*) AS statements, sum(query_time)::BIGINT AS total_us,
    sum(lock_time)::BIGINT AS lock_us, max(query_time) AS longest_us
FROM (SELECT *, start_time::DATE AS log_date, hour(start_time)::INT AS log_hour FROM ${application_statements})
WHERE start_time IS NOT NULL
GROUP BY ROLLUP (db, log_date, log_hour)
