WITH steps AS (
    SELECT user_id, lag(route) OVER in_order AS from_route, route AS to_route
    FROM (SELECT DISTINCT * FROM ${routed_api_calls})
    WHERE user_id IS NOT NULL AND url IS NOT NULL AND call_start_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY call_start_time, call_id)
    QUALIFY call_start_time <= lag(call_start_time) OVER in_order + INTERVAL 30 MINUTE
)
SELECT from_route, to_route, count(*) AS transitions, count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_route) AS share
FROM steps
GROUP BY from_route, to_route
