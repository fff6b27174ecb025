SELECT shape, min(start_time) AS first_seen, count(*) AS statements, max(query_time) AS longest_us
FROM ${statements_with_shapes}
WHERE start_time < '2024-01-16'
GROUP BY shape
HAVING first_seen::DATE = DATE '2024-01-15'
