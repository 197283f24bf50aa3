"""Mergeable, bounded-size quantile sketches using Spark's built-in KLL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sketch is exact up to this many values. Beyond that, it retains about three times as many
# (25 KB), and its rank error is under 0.3% with 99% confidence, regardless of merge order.
SKETCH_SIZE = 1024


def build_sketch(value: Column | str) -> Column:
    """Aggregate values into a sketch. Nulls are skipped."""
    return F.kll_sketch_agg_double(value, SKETCH_SIZE)


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate sketches into one. Nulls are skipped."""
    return F.kll_merge_agg_double(sketch, SKETCH_SIZE)


def merge_sketch_pair(left: Column, right: Column) -> Column:
    """Merge two sketch columns row by row."""
    return F.kll_sketch_merge_double(left, right)


def sketch_count(sketch: Column | str) -> Column:
    """Return the exact number of values added to a sketch."""
    return F.kll_sketch_get_n_double(sketch)


def sketch_quantile(sketch: Column | str, fraction: float) -> Column:
    """Estimate the nearest-rank percentile from a non-empty sketch."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(float(fraction)))
