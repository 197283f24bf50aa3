"""Batch replays that measure how late and out-of-order readings affect the results."""
