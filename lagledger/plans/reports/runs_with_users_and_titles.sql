SELECT audit_id, query_id, title, run_by, name
FROM query_audit
JOIN ${named_users} ON user_id = run_by
JOIN saved_queries USING (query_id)
