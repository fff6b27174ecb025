SELECT time_of_exec::DATE AS log_date, query_id, count(*) AS log_rows,
    coalesce(sum(time_to_finish) FILTER (time_to_finish > 0), 0)::BIGINT AS total_ms,
    max(time_to_finish) AS longest_ms,
    max(CASE WHEN logged_at < '2024-01-16' THEN 1 WHEN logged_at < '2024-01-30' THEN 2 ELSE 3 END)
        AS last_delivery
FROM ${counted_audit_rows}
WHERE time_of_exec IS NOT NULL
GROUP BY ALL
