SELECT user_id, name, count(*) AS cnt, round(max(time_to_finish) / 1000)::BIGINT AS time_taken
FROM query_audit
JOIN ${named_users} ON user_id = run_by
WHERE query_id IS NULL AND time_of_exec BETWEEN '2024-01-15 00:00:00' AND '2024-01-15 23:59:59'
GROUP BY ALL
