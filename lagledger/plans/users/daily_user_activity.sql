SELECT start::DATE AS log_date, user_id, name, count(query_id) AS saved_rows,
    count(*) FILTER (NOT is_call AND query_id IS NULL) AS ad_hoc_rows,
    coalesce(sum(time_to_finish) FILTER (time_to_finish > 0), 0)::BIGINT AS query_ms,
    count(*) FILTER (is_call) AS calls, count(*) FILTER (unfinished) AS unfinished_calls
FROM ${events_of_users}
JOIN ${named_users} USING (user_id)
GROUP BY ALL
