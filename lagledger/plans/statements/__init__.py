"""Analyses of the database server's slow query log."""
