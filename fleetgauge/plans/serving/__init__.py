"""Queries against the serving tables."""
