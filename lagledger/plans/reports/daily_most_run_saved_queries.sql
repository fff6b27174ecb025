SELECT report_date,
    (row_number() OVER (PARTITION BY report_date ORDER BY runs DESC, query_id, name))::INT AS rank,
    query_id, title, name, runs AS count
FROM ${daily_query_user_summary}
QUALIFY rank <= 5
