"""Structured Streaming jobs and utilities for replaying a stored table through them."""
