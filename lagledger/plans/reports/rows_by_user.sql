SELECT user_id, name, count(*) AS count
FROM ${counted_audit_rows}
JOIN ${named_users} ON user_id = run_by
GROUP BY ALL
