SELECT report_date,
    (row_number() OVER (PARTITION BY report_date ORDER BY query_time DESC, start_time, query, db))::INT AS rank,
    start_time, query, query_time // 1000000 AS time_taken, db AS database
FROM ${application_statements}
WHERE report_date IS NOT NULL
QUALIFY rank <= 5
