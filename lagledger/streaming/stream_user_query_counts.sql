SELECT * FROM ${daily_user_row_counts}
