SELECT saved.query_id, title, max(time_of_exec) AS last_run,
    'https://app.example/ui/#/queries/addedit?queryId=' || saved.query_id AS query_url
FROM saved_queries saved
LEFT JOIN query_audit audit ON audit.query_id = saved.query_id AND time_of_exec < '2024-02-05'
GROUP BY saved.query_id, title
HAVING last_run IS NULL OR last_run < '2024-01-22'
