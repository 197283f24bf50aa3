"""Rank devices by load: ``percentile95`` descending, with ties going to the greater ``device_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.operators.scans import with_row_number

TOP_SIZE = 10

# By default, Spark applies a window group limit before the shuffle for ranks up to this value.
EARLY_CUT_LIMIT = 1000


def newest_window_end(metrics: DataFrame) -> Column:
    """Return the latest ``window_end`` as a scalar subquery, which Spark pushes into file scans."""
    return metrics.agg(F.max("window_end")).scalar()


def top_n_per_window(metrics: DataFrame, n: int = TOP_SIZE) -> DataFrame:
    """Return the top ``n`` rows with a non-null value per ``window_end``, adding ``top_rank``."""
    return top_n_per_group(metrics, ["window_end"], n)


def top_n_per_group(metrics: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Like :func:`top_n_per_window`, but grouped by arbitrary ``keys``."""
    if n < 0:
        raise ValueError(f"n cannot be negative, got {n}")
    candidates = metrics.filter(F.col("percentile95").isNotNull())
    order_by = [F.desc("percentile95"), F.desc("device_id")]
    if n <= EARLY_CUT_LIMIT:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        ranked_df = candidates.withColumn("top_rank", row_number)
    else:
        ranked_df = with_row_number(candidates, keys, order_by, "top_rank")
    rank = F.col("top_rank")
    return ranked_df.filter(rank <= n).withColumn("top_rank", rank.cast("int"))
