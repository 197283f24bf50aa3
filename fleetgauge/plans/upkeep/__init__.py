"""Maintenance jobs that write, reconcile, audit and prune the serving tables."""
