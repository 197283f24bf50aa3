"""Merge and compare result rows by their key, ``(device_id, window_end)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.rows import last_non_null, encode_sort_key
from fleetgauge.schemas import METRIC_VALUE_COLUMNS, METRIC_KEY, WRITE_ORDER


def net_writes(writes: DataFrame) -> DataFrame:
    """Compact writes into one equivalent row per key, keeping each field's last non-null value."""
    latest_values = [
        last_non_null(F.col(name), F.col("position")).alias(name)
        for name in METRIC_VALUE_COLUMNS
    ]
    with_sort_key = writes.withColumn("position", encode_sort_key(*WRITE_ORDER))
    return with_sort_key.groupBy(*METRIC_KEY).agg(*latest_values)


def full_outer_join_as_structs(**named_dfs: DataFrame) -> DataFrame:
    """Full outer join two tables by key, with each side's fields as a struct, null if unmatched."""
    left, right = (
        df.select(*METRIC_KEY, F.struct(*METRIC_VALUE_COLUMNS).alias(name))
        for name, df in named_dfs.items()
    )
    return left.join(right, list(METRIC_KEY), "full")
