WITH endpoints AS (
    SELECT method, route, count(*) AS calls, count(*) FILTER (call_end_time IS NULL) AS unfinished,
        list_sort(list((epoch_us(call_end_time) - epoch_us(call_start_time)) // 1000)
            FILTER (call_end_time >= call_start_time)) AS ms
    FROM ${routed_api_calls}
    GROUP BY method, route
)
SELECT method, route, calls, unfinished, list_avg(ms) AS mean_ms,
    ms[ceil(50 * len(ms) / 100)::BIGINT] AS p50_ms, ms[ceil(95 * len(ms) / 100)::BIGINT] AS p95_ms,
    list_max(ms) AS max_ms
FROM endpoints
