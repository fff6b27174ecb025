WITH arrivals (table_name, late) AS (
    SELECT 'query_audit', epoch_us(logged_at) - epoch_us(time_of_exec::DATE + 1) FROM query_audit
    UNION ALL SELECT 'api_calls', epoch_us(logged_at) - epoch_us(call_start_time::DATE + 1) FROM api_calls
), hours AS (
    SELECT table_name, CASE WHEN late < 0 THEN 0 ELSE late // 3600000000 + 1 END AS hours_after_day, late
    FROM arrivals
    WHERE late IS NOT NULL
), all_hours AS (
    SELECT table_name, unnest(generate_series(0, max(hours_after_day))) AS hours_after_day FROM hours GROUP BY table_name
)
SELECT table_name, hours_after_day, count(late) AS log_rows,
    sum(count(late)) OVER (PARTITION BY table_name ORDER BY hours_after_day)
        / sum(count(late)) OVER (PARTITION BY table_name) AS complete_share
FROM all_hours
LEFT JOIN hours USING (table_name, hours_after_day)
GROUP BY table_name, hours_after_day
