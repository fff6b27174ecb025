"""Saved query analyses based on the audit log."""
