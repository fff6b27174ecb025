WITH queries AS (
    SELECT query_id, title, count(*) AS n, count(DISTINCT run_by) AS user_count,
        list(time_to_finish ORDER BY time_to_finish) AS ms
    FROM ${counted_audit_rows}
    JOIN saved_queries USING (query_id)
    WHERE time_to_finish >= 0
    GROUP BY ALL
)
SELECT query_id, title, n AS log_rows, user_count, list_avg(ms) AS mean_ms,
    ms[ceil(50 * n / 100)::BIGINT] AS p50_ms, ms[ceil(95 * n / 100)::BIGINT] AS p95_ms,
    ms[ceil(99 * n / 100)::BIGINT] AS p99_ms, ms[n] AS max_ms
FROM queries
