WITH calls AS (
    SELECT DISTINCT call_id, call_start_time, call_end_time FROM api_calls WHERE call_end_time > call_start_time
), steps (instant, step) AS (
    SELECT call_start_time, 1 FROM calls
    UNION ALL
    SELECT call_end_time, -1 FROM calls
    UNION ALL
    SELECT unnest(generate_series(date_trunc('hour', min(call_start_time)), max(call_end_time), INTERVAL 1 HOUR)), 0
    FROM calls
), in_flight AS (
    SELECT date_trunc('hour', instant) AS hour_start, (sum(sum(step)) OVER (ORDER BY instant))::BIGINT AS peak_calls,
        instant AS peak_at
    FROM steps
    GROUP BY instant
)
SELECT * FROM in_flight
WHERE peak_calls > 0
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_calls DESC, peak_at) = 1
