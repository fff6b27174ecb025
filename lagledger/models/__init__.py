"""Jobs that train models on the logs. Parameters that scale with users, queries or URLs are kept in DataFrames."""
