SELECT * EXCLUDE (query_sql) FROM query_audit
