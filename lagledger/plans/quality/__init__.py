"""Data quality jobs for the logs and the reports built from them."""
