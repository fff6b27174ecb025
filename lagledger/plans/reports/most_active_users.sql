SELECT * EXCLUDE (report_date) FROM ${daily_most_active_users} WHERE report_date = DATE '2024-01-15'
