"""Exact order statistics for groups of any size.

Small groups are sorted as a single array. Hot groups are reduced to a count per distinct value and
range-partitioned. The range totals locate each requested rank, and only those ranges are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import Rank
from fleetgauge.operators.skew import range_partition, split_hot_keys


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with the value at each of ``ranks``, plus any ``extra_aggs``.

    Null values are not ranked. A group containing only nulls gets null for every rank.
    """
    keys = list(keys)
    split = split_hot_keys(df, keys)

    def select_by_sorting(light_df: DataFrame) -> DataFrame:
        values, size = F.col("_values"), F.size("_values")
        rank_values = {
            name: F.get(values, rank.of(size).cast("int") - 1)
            for name, rank in ranks.items()
        }
        sorted_values = F.sort_array(F.collect_list(value_col)).alias("_values")
        return (
            light_df.groupBy(*keys)
            .agg(sorted_values, *extra_aggs)
            .withColumns(rank_values)
            .drop("_values")
        )

    def select_by_counting(hot_df: DataFrame) -> DataFrame:
        value_counts = (
            hot_df.groupBy(*keys, F.col(value_col).alias("value"))
            .count()
            .filter("value IS NOT NULL")
        )
        value_counts = range_partition(
            value_counts, [*keys, "value"], split.estimated_hot_rows
        )
        range_counts = value_counts.groupBy(*keys, "_range").agg(
            F.sum("count").alias("count")
        )
        candidates = value_counts.join(
            find_rank_ranges(range_counts, keys, ranks), [*keys, "_range"]
        )
        groups = hot_df.groupBy(*keys).agg(F.count("*").alias("_rows"), *extra_aggs)
        return groups.join(
            select_values_at_ranks(candidates, keys, ranks), keys, "left"
        ).drop("_rows", "_total")

    return split.apply(select_by_sorting, select_by_counting)


def find_rank_ranges(
    range_counts: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return the ranges containing a requested rank, given a ``count`` per group and ``_range``.

    Adds ``_total``, the group size, and ``_below``, the number of values in lower ranges.
    """
    by_range = Window.partitionBy(*keys).orderBy("_range")
    full_frame = by_range.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = range_counts.withColumns(
        {
            "_below": F.sum("count").over(by_range) - F.col("count"),
            "_total": F.sum("count").over(full_frame),
        }
    )
    return cumulative_df.filter(
        reduce(or_, map(_contains_rank, set(ranks.values())))
    ).drop("count")


def select_values_at_ranks(
    candidates: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return the value at each rank.

    ``candidates`` holds a ``count`` per ``value`` within the ranges from :func:`find_rank_ranges`.
    """
    by_position = Window.partitionBy(*keys, "_range").orderBy("_position")
    count_below = F.col("_below") + F.sum("count").over(by_position) - F.col("count")
    return (
        candidates.withColumn("_below", count_below)
        .groupBy(*keys, "_total")
        .agg(
            *[
                F.max(F.when(_contains_rank(r), F.col("value"))).alias(name)
                for name, r in ranks.items()
            ]
        )
    )


def _contains_rank(rank: Rank) -> Column:
    return (rank.of(F.col("_total")) - F.col("_below")).between(1, F.col("count"))
