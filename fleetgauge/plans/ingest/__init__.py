"""Decode, validate and audit device messages."""
