"""Device fleet CPU telemetry on Spark: sliding-window percentiles, late data and serving tables."""

from fleetgauge.settings import JobSettings, Lateness, Windows

__all__ = ["JobSettings", "Lateness", "Windows"]
