"""Sinks for date-partitioned tables, HTML files and intermediate tables."""
