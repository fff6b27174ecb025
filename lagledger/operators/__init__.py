"""Reusable DataFrame transformations for building jobs.

All operators assume skewed data: one user, query, database or duplicated row may account for a large share of a log.
None sends such a hot key to a single task, and each documents how it bounds the work per task.
"""
