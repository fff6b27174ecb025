SELECT shape, count(*) AS statements, count(DISTINCT db) AS db_count, sum(query_time)::BIGINT AS total_us,
    max(query_time) AS longest_us, sum(lock_time)::BIGINT AS lock_us, sum(rows_sent)::BIGINT AS rows_sent,
    sum(rows_examined)::BIGINT AS rows_examined, min(start_time) AS first_seen, max(start_time) AS last_seen
FROM ${statements_with_shapes}
GROUP BY shape
