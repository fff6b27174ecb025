WITH spans AS (
    SELECT db, start_time, query_time, start_time + to_microseconds(query_time) AS end_time
    FROM slow_log
    WHERE start_time IS NOT NULL AND query_time > 0
), placed AS (
    SELECT *, max(end_time) OVER (
        PARTITION BY db ORDER BY start_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS latest_end
    FROM spans
), periods AS (
    SELECT *, max(start_time) FILTER (latest_end IS NULL OR start_time > latest_end)
        OVER (PARTITION BY db ORDER BY start_time) AS period_start
    FROM placed
)
SELECT db, period_start, max(end_time) AS period_end, count(*) AS statements,
    sum(query_time)::BIGINT AS total_us
FROM periods
GROUP BY ALL
