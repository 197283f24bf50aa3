"""Sliding-window percentiles, and summaries retained after the raw readings are deleted."""
