"""Overload detection, baselines and models of device load."""
