SELECT query_id, title, name, max(time_to_finish) AS longest_ms
FROM ${counted_audit_rows}
JOIN ${named_users} ON user_id = run_by
JOIN saved_queries USING (query_id)
GROUP BY ALL
