"""Sliding-window assignment. Each row gets a window index range instead of a copy per window."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_div
from fleetgauge.settings import Windows


def first_ending_after(epoch_ms: Column, windows: Windows) -> Column:
    """Return the index of the earliest window that ends after ``epoch_ms``."""
    return floor_div(epoch_ms - windows.size_ms, windows.slide_ms) + 1


def window_range(epoch_ms: Column, windows: Windows) -> dict[str, Column]:
    """Return the inclusive index range of the windows that contain ``epoch_ms``."""
    return {
        "first_window": first_ending_after(epoch_ms, windows),
        "last_window": floor_div(epoch_ms, windows.slide_ms),
    }


def explode_windows(start_col: str = "first_window") -> Column:
    """Explode a window range into one row per ``window``. Intended for pre-aggregated rows."""
    return F.explode(F.sequence(start_col, "last_window")).alias("window")


def window_bounds(
    windows: Windows, to_timestamp: Callable[[Column], Column] = F.timestamp_millis
) -> tuple[Column, Column]:
    """Return ``window_start`` and the exclusive ``window_end`` for the ``window`` index column."""
    start_ms = F.col("window") * windows.slide_ms
    return (
        to_timestamp(start_ms).alias("window_start"),
        to_timestamp(start_ms + windows.size_ms).alias("window_end"),
    )
