"""Compute ordered running aggregates without sorting an entire hot group in one task.

Hot groups are range-partitioned. Each range is reduced to one row, a window over those few rows
gives the aggregate of all preceding ranges, and the ranges are then scanned in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.rows import last_non_null
from fleetgauge.operators.skew import range_partition, split_hot_keys


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows, excluding the current row."""

    value: Column
    accumulate: Callable[[Column], Column]
    reduce_range: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    initial: int | None = None


def sum_before(value: Column) -> RunningAggregate:
    """Return the running sum of preceding values, which is 0 for a group's first row."""
    return RunningAggregate(
        value, F.sum, F.sum, lambda local, prefix: local + prefix, initial=0
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the running maximum of preceding values, which is null if there are none."""
    return RunningAggregate(value, F.max, F.max, F.greatest)


def last_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null preceding value, or null if there is none."""
    return RunningAggregate(
        value,
        lambda v: F.last(v, ignorenulls=True),
        lambda v: last_non_null(v, F.col("_position")),
        F.coalesce,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *passes: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per group. Each pass may use columns added by earlier passes.

    ``order_by`` must be unique within a group.
    """
    split = split_hot_keys(df, keys)

    def scan_by_group(light_df: DataFrame) -> DataFrame:
        for aggs in passes:
            light_df = light_df.withColumns(
                {
                    name: _aggregate_preceding(agg, agg.value, keys, order_by)
                    for name, agg in aggs.items()
                }
            )
        return light_df

    def scan_by_range(hot_df: DataFrame) -> DataFrame:
        hot_df = range_partition(hot_df, [*keys, *order_by], split.estimated_hot_rows)
        for aggs in passes:
            hot_df = _scan_ranges(hot_df, keys, aggs)
        return hot_df.drop("_range", "_position")

    return split.apply(scan_by_group, scan_by_range)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must be unique within a group."""
    split = split_hot_keys(df, keys)
    window_spec = Window.partitionBy(*keys).orderBy(*order_by)

    def number_by_group(light_df: DataFrame) -> DataFrame:
        return light_df.withColumn(
            output_col, F.row_number().over(window_spec).cast("long")
        )

    def number_by_range(hot_df: DataFrame) -> DataFrame:
        hot_df = range_partition(hot_df, [*keys, *order_by], split.estimated_hot_rows)
        range_keys = [*keys, "_range"]
        last_row_number = F.sum("count").over(
            Window.partitionBy(*keys).orderBy("_range")
        )
        offsets_df = (
            hot_df.groupBy(*range_keys)
            .agg(F.count("*").alias("count"), F.max("_position").alias("last"))
            .select(*range_keys, (last_row_number - F.col("last")).alias("_shift"))
        )
        numbered_df = hot_df.join(offsets_df, range_keys).withColumn(
            output_col, F.col("_position") + F.col("_shift")
        )
        return numbered_df.drop("_range", "_position", "_shift")

    return split.apply(number_by_group, number_by_range)


def _scan_ranges(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    range_keys = [*keys, "_range"]
    totals_df = df.groupBy(*range_keys).agg(
        *[agg.reduce_range(agg.value).alias(name) for name, agg in aggs.items()]
    )
    prefix_df = totals_df.withColumns(
        {
            name: _aggregate_preceding(agg, F.col(name), keys, ["_range"])
            for name, agg in aggs.items()
        }
    )
    return df.join(prefix_df, range_keys).withColumns(
        {
            name: agg.combine(
                _aggregate_preceding(agg, agg.value, range_keys, ["_position"]),
                F.col(name),
            )
            for name, agg in aggs.items()
        }
    )


def _aggregate_preceding(
    agg: RunningAggregate,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> Column:
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = agg.accumulate(value).over(preceding)
    return result if agg.initial is None else F.coalesce(result, F.lit(agg.initial))
