"""System-wide analyses across all three logs."""
