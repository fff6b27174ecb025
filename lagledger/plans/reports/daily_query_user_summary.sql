SELECT report_date, query_id, name, title, count(DISTINCT run_by) AS accounts, count(*) AS log_rows,
    (count(*) + 1) // 2 AS runs, round(max(time_to_finish) / 1000)::BIGINT AS time_taken
FROM ${counted_audit_rows}
JOIN ${named_users} ON user_id = run_by
JOIN saved_queries USING (query_id)
WHERE report_date IS NOT NULL
GROUP BY ALL
