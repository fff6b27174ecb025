WITH weeks AS (
    SELECT query_id, date_trunc('week', time_of_exec)::DATE AS week_start, title, count(*) AS log_rows,
        list(time_to_finish ORDER BY time_to_finish)[(count(*) + 1) // 2] AS median_ms
    FROM ${counted_audit_rows}
    JOIN saved_queries USING (query_id)
    WHERE time_to_finish >= 0
    GROUP BY 1, 2, 3
    HAVING count(*) >= 5
)
SELECT later.*, earlier.log_rows AS previous_rows, earlier.median_ms AS previous_median_ms
FROM weeks later
JOIN weeks earlier ON earlier.query_id = later.query_id AND earlier.week_start = later.week_start - 7
WHERE earlier.median_ms > 0 AND later.median_ms >= 2 * earlier.median_ms
