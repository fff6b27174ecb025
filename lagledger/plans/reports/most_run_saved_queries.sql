SELECT * EXCLUDE (report_date) FROM ${daily_most_run_saved_queries} WHERE report_date = DATE '2024-01-15'
