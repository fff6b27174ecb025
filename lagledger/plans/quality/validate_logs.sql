WITH checked AS (
    SELECT 'query_audit' AS table_name, time_of_exec IS NULL AS no_time, time_to_finish IS NULL AS no_duration,
        (time_to_finish < 0) IS TRUE AS negative_duration, coalesce(query_sql, '') = '' AS no_text,
        row_number() OVER (PARTITION BY logged) > 1 AS repeated,
        NOT EXISTS (FROM users WHERE user_id = run_by) AS unknown_user,
        query_id IS NOT NULL AND query_id NOT IN (SELECT query_id FROM saved_queries) AS unknown_query
    FROM query_audit logged
    UNION ALL BY NAME
    SELECT 'api_calls' AS table_name, call_start_time IS NULL AS no_time, call_end_time IS NULL AS no_duration,
        (call_end_time < call_start_time) IS TRUE AS negative_duration, coalesce(url, '') = '' AS no_text,
        row_number() OVER (PARTITION BY logged) > 1 AS repeated,
        NOT EXISTS (FROM users WHERE users.user_id = logged.user_id) AS unknown_user
    FROM api_calls logged
    UNION ALL BY NAME
    SELECT 'slow_log' AS table_name, start_time IS NULL AS no_time, query_time IS NULL AS no_duration,
        (query_time < 0) IS TRUE AS negative_duration, coalesce(octet_length(sql_text), 0) = 0 AS no_text,
        row_number() OVER (PARTITION BY logged) > 1 AS repeated,
        sql_text IS NOT NULL AND try(decode(sql_text)) IS NULL AS bad_utf8
    FROM slow_log logged
), with_any AS (
    SELECT *, list_bool_or(list_value(*COLUMNS(* EXCLUDE (table_name)))) AS "any" FROM checked
), rules AS (
    SELECT table_name,
        unnest(['no_time', 'no_duration', 'negative_duration', 'no_text', 'repeated', 'any'] || own) AS rule
    FROM (
        VALUES ('query_audit', ['unknown_user', 'unknown_query']), ('api_calls', ['unknown_user']),
            ('slow_log', ['bad_utf8'])
    ) logs (table_name, own)
)
SELECT table_name, rule, count(*) FILTER (broken) AS failing_rows, count(broken) AS total_rows
FROM rules
LEFT JOIN (UNPIVOT with_any ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule VALUE broken)
    USING (table_name, rule)
GROUP BY ALL
