SELECT * FROM ${daily_most_active_users} WHERE report_date <> DATE '2024-01-15' OR rank <= 3
