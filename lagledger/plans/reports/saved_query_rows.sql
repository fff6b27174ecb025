SELECT * FROM query_audit WHERE query_id IS NOT NULL
