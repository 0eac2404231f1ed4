"""Skew-tolerant utilities for joins, row numbering and batching."""
