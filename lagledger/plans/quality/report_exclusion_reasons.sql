SELECT time_of_exec::DATE AS log_date,
    CASE
        WHEN time_of_exec IS NULL THEN 'no_time'
        WHEN time_of_exec::TIME > TIME '23:59:59' THEN 'last_second'
        WHEN audit.query_id IS NULL THEN 'ad_hoc'
        WHEN query_sql IS NULL THEN 'no_sql'
        WHEN query_sql ILIKE '%limit 0, 101%' THEN 'paged'
        WHEN user_id IS NULL THEN 'unknown_user'
        WHEN saved.query_id IS NULL THEN 'unknown_query'
        ELSE 'reported'
    END AS reason,
    count(*) AS log_rows,
    coalesce(sum(time_to_finish) FILTER (time_to_finish > 0), 0)::BIGINT AS total_ms,
    max(time_to_finish) AS longest_ms
FROM query_audit audit
LEFT JOIN users ON user_id = run_by
LEFT JOIN saved_queries saved ON saved.query_id = audit.query_id
GROUP BY ALL
