SELECT * FROM ${daily_slowest_saved_queries}
