WITH hours AS (
    SELECT date_trunc('hour', call_start_time) AS hour_start, count(*) AS calls,
        list(call_ms ORDER BY call_ms)[(count(*) + 1) // 2] AS median_ms
    FROM ${timed_api_calls}
    GROUP BY 1
), compared AS (
    SELECT *, (
        SELECT CASE WHEN count(*) >= 24 THEN list(median_ms ORDER BY median_ms)[(count(*) + 1) // 2] END
        FROM hours
        WHERE hour_start >= this.hour_start - INTERVAL 168 HOUR AND hour_start < this.hour_start
    ) AS baseline_ms
    FROM hours this
)
SELECT *, (median_ms > 3 * baseline_ms) IS TRUE AS anomalous FROM compared
