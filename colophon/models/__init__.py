"""Models that are trained on the records, persisted, and loaded from storage for scoring."""
