SELECT * EXCLUDE (report_date) FROM ${daily_slowest_statements} WHERE report_date = DATE '2024-01-15'
