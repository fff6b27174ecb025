SELECT translate(query_sql, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        .regexp_replace('''[^'']*''|[0-9]+', '?', 'g')
        .regexp_replace('[ \t\n\v\f\r]+', ' ', 'g')
        .regexp_replace('[?][?, ]*[?]', '?', 'g')
        .trim(' ') AS shape,
    count(DISTINCT time_of_exec::DATE) AS days, count(DISTINCT run_by) AS user_count, count(*) AS log_rows,
    coalesce(sum(time_to_finish) FILTER (time_to_finish > 0), 0)::BIGINT AS total_ms,
    max(time_of_exec) AS last_run
FROM query_audit
WHERE query_id IS NULL AND query_sql <> '' AND time_of_exec IS NOT NULL
GROUP BY shape
HAVING days >= 3
