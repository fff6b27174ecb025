"""Jobs that maintain stored copies and aggregates of the logs."""
