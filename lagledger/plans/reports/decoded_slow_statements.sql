SELECT start_time, query, encode(query) = sql_text AS valid_utf8, query_time // 1000000 AS time_taken,
    db AS database
FROM ${application_statements}
