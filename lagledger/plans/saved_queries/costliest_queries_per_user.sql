WITH pairs AS (
    SELECT user_id, name, query_id, title, count(*) AS log_rows, sum(time_to_finish)::BIGINT AS total_ms
    FROM ${counted_audit_rows}
    JOIN ${named_users} ON user_id = run_by
    JOIN saved_queries USING (query_id)
    WHERE time_to_finish > 0
    GROUP BY ALL
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY total_ms DESC, query_id))::INT AS rank,
    name, query_id, title, log_rows, total_ms, total_ms / sum(total_ms) OVER (PARTITION BY user_id) AS share
FROM pairs
QUALIFY rank <= 3
