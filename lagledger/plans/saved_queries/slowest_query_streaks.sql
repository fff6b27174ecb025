WITH listed AS (FROM ${daily_slowest_saved_queries}), openings AS (
    SELECT DISTINCT query_id, report_date AS first_day
    FROM listed today
    WHERE NOT EXISTS (FROM listed WHERE query_id = today.query_id AND report_date = today.report_date - 1)
)
SELECT listed.query_id, first_day, max(report_date) AS last_day, count(DISTINCT report_date) AS days, title,
    min(rank) AS best_rank, max(time_taken) AS worst_time_taken
FROM listed
ASOF JOIN openings ON openings.query_id = listed.query_id AND report_date >= first_day
GROUP BY ALL
