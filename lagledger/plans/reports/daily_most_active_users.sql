SELECT report_date, (row_number() OVER (PARTITION BY report_date ORDER BY count DESC, user_id))::INT AS rank,
    name, count
FROM ${daily_user_row_counts}
QUALIFY rank <= 10
