SELECT report_date, db AS database,
    (row_number() OVER (PARTITION BY report_date, db ORDER BY query_time DESC, start_time, query))::INT AS rank,
    start_time, query, query_time // 1000000 AS time_taken
FROM ${application_statements}
WHERE report_date IS NOT NULL
QUALIFY rank <= 5
