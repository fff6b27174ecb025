SELECT report_date,
    (row_number() OVER (PARTITION BY report_date ORDER BY time_taken DESC, query_id, name))::INT AS rank,
    query_id, title, name, time_taken
FROM ${daily_query_user_summary}
QUALIFY rank <= 5
