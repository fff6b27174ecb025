SELECT * FROM ${slowest_statements_per_database}
