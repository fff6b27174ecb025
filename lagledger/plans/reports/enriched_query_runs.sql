SELECT DISTINCT audit_id, time_of_exec, query_id, title, run_by, name,
    round(time_to_finish / 1000)::BIGINT AS time_taken,
    'https://app.example/ui/#/queries/addedit?queryId=' || query_id AS query_url
FROM ${counted_audit_rows}
JOIN ${named_users} ON user_id = run_by
JOIN saved_queries USING (query_id)
