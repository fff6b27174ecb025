"""Analyses of the API call log."""
