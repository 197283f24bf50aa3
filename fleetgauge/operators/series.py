"""Helpers for treating each device's results as a per-minute time series.

A device has at most one row per minute, regardless of its event volume. A window partitioned by
device is therefore bounded by the time span and needs no skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE_MS, period_number


def end_minute() -> Column:
    """Return ``window_end`` in minutes since the epoch."""
    return period_number("window_end", MINUTE_MS)


def device_time_window_spec() -> WindowSpec:
    """Return a window spec partitioned by device and ordered by time."""
    return Window.partitionBy("device_id").orderBy("window_end")


def with_run_id(df: DataFrame) -> DataFrame:
    """Add a ``run`` ID shared by a device's rows in consecutive minutes (gaps and islands)."""
    return df.withColumn(
        "run", end_minute() - F.row_number().over(device_time_window_spec())
    )
