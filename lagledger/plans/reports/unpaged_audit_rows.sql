SELECT * FROM query_audit WHERE query_sql NOT ILIKE '%limit 0, 101%'
