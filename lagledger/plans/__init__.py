"""Batch jobs grouped by subject. Each takes a SparkSession and a source, and returns a DataFrame."""
