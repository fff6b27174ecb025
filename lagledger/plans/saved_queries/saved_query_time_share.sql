WITH totals AS (
    SELECT query_id, title, sum(time_to_finish)::BIGINT AS total_ms
    FROM ${counted_audit_rows}
    JOIN saved_queries USING (query_id)
    WHERE time_to_finish >= 0
    GROUP BY ALL
)
SELECT *, row_number() OVER by_time AS rank, total_ms / sum(total_ms) OVER () AS share,
    sum(total_ms) OVER by_time / sum(total_ms) OVER () AS cumulative_share
FROM totals
WHERE total_ms > 0
WINDOW by_time AS (ORDER BY total_ms DESC, query_id)
