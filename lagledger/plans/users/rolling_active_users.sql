WITH active AS (
    SELECT DISTINCT user_id, start::DATE AS active_on, min(start::DATE) OVER (PARTITION BY user_id) AS first_on
    FROM ${events_of_users}
    JOIN users USING (user_id)
), calendar AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-02-04', INTERVAL 1 DAY))::DATE AS log_date
)
SELECT log_date, count(*) FILTER (active_on = log_date) AS day_users, count(DISTINCT user_id) AS week_users,
    count(*) FILTER (first_on = log_date) AS new_users
FROM calendar
LEFT JOIN active ON active_on BETWEEN log_date - 6 AND log_date
GROUP BY log_date
