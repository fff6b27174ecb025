SELECT 'slowest_saved_queries' AS report, * FROM ${daily_slowest_saved_queries}
UNION ALL BY NAME
SELECT 'most_run_saved_queries' AS report, * FROM ${daily_most_run_saved_queries}
UNION ALL BY NAME
SELECT 'most_active_users' AS report, * FROM ${daily_most_active_users}
UNION ALL BY NAME
SELECT 'slowest_api_calls' AS report, * FROM ${daily_slowest_api_calls}
UNION ALL BY NAME
SELECT 'slowest_statements' AS report, * FROM ${daily_slowest_statements}
