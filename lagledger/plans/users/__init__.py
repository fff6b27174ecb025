"""User analyses across the audit log and the API log."""
