"""Writers for user-facing output: CSV sheets, crosstabs and quarantined input."""
