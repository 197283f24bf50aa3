"""Detect groups that are too large for one task, and salt or range-partition them.

Most groups are small, and the cheapest plan processes each of them in a single task. The operators
built on this module use that plan wherever it is safe, and route only the remaining *hot* groups
through a slower path that has no limit on group size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_div
from fleetgauge.sources.workspace import write_table

GROUP_LIMIT_SETTING = "spark.fleetgauge.maxGroupRows"
BROADCAST_LIMIT_SETTING = "spark.fleetgauge.maxBroadcastRows"

# Expected number of sampled rows for a group at the size limit. At this rate, the probability of
# missing a group three times as large is below one in a trillion.
_SAMPLES_AT_LIMIT = 32
_RANGES_PER_FULL_GROUP = 64
_MAX_BROADCAST_BYTES = 32 * 2**20


def group_limit(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a group across tasks."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, "500000"))


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it is too large to broadcast."""
    limit = int(df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, "200000"))
    head = df.limit(limit + 1).toArrow()
    return (
        head if head.num_rows <= limit and head.nbytes <= _MAX_BROADCAST_BYTES else None
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare ``df`` for a broadcast join if it is small enough, otherwise for a shuffle join.

    A large input is materialized first: Spark splits a skewed join only if both sides come directly
    from a shuffle, which the result of an aggregation does not.
    """
    collected = collect_if_small(df)
    return write_table(df) if collected is None else _broadcast(collected, df)


@dataclass(frozen=True)
class SkewSplit:
    """Rows split by group size. ``hot`` is ``None`` if no group is oversized.

    ``hot_groups`` holds the keys of each hot group and its number of salt buckets, ``_pieces``.
    """

    light: DataFrame
    hot: DataFrame | None = None
    hot_groups: DataFrame | None = None
    estimated_hot_rows: int = 0

    def apply(
        self,
        light_fn: Callable[[DataFrame], DataFrame],
        hot_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Transform the light and hot rows separately and union the results."""
        result = light_fn(self.light)
        return result if self.hot is None else result.unionByName(hot_fn(self.hot))

    def dealt_out(self, df: DataFrame, hash_columns: Sequence[str]) -> DataFrame:
        """Return the rows of hot groups, salted with a ``_piece`` hashed from ``hash_columns``."""
        return self._with_piece(df, F.pmod(F.xxhash64(*hash_columns), "_pieces"))

    def in_every_piece(self, df: DataFrame) -> DataFrame:
        """Return the rows of hot groups, replicated for each ``_piece`` salt of their group."""
        return self._with_piece(
            df, F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        )

    def _with_piece(self, df: DataFrame, salt: Column) -> DataFrame:
        hot_df = df.join(self.hot_groups, self.hot_groups.drop("_pieces").columns)
        return hot_df.withColumn("_piece", salt).drop("_pieces")


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> SkewSplit:
    """Separate the groups with more than about ``limit`` rows. Keys must not be null.

    Group sizes are estimated eagerly from a random sample of the key columns. Sampling only affects
    which path a group takes: every row is in exactly one of the two outputs.
    """
    limit = limit or group_limit(df.sparkSession)
    fraction = min(_SAMPLES_AT_LIMIT / limit, 1.0)
    num_buckets = F.ceil(F.count("*") / (fraction * limit)).alias("_pieces")
    groups = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(num_buckets)
        .filter("_pieces > 1")
    )

    collected = collect_if_small(groups)
    if collected is None:
        groups = write_table(groups)
        total_buckets = groups.agg(F.sum("_pieces")).first()[0]
        # A busy device has a hot group for every minute. Treating all its groups as hot keeps the
        # key list small enough to broadcast, which avoids shuffling every row just to classify it.
        coarse_groups = groups.groupBy(keys[0]).agg(F.max("_pieces").alias("_pieces"))
        collected = collect_if_small(coarse_groups)
        groups = groups if collected is None else _broadcast(collected, coarse_groups)
    elif collected.num_rows == 0:
        return SkewSplit(df)
    else:
        groups = _broadcast(collected, groups)
        total_buckets = sum(collected["_pieces"].to_pylist())
    join_keys = groups.drop("_pieces").columns
    light_df = df.join(groups, join_keys, "left_anti")
    hot_df = df.join(groups, join_keys, "left_semi")
    return SkewSplit(light_df, hot_df, groups, total_buckets * limit)


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str, row_id: str
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``df`` by a hash of ``row_id``."""
    split = split_hot_keys(df, keys)

    def join_salted(hot_df: DataFrame) -> DataFrame:
        replicated = split.in_every_piece(other)
        return (
            split.dealt_out(hot_df, [row_id])
            .join(replicated, [*keys, "_piece"], how)
            .drop("_piece")
        )

    return split.apply(
        lambda light_df: light_df.join(other, list(keys), how), join_salted
    )


def range_partition(
    df: DataFrame, order_by: Sequence[str | Column], estimated_rows: int
) -> DataFrame:
    """Sort rows globally, adding an increasing ``_position`` and the ``_range`` it falls in.

    Positions are consecutive within a range, and neither the size of a range nor the number of
    ranges grows faster than the square root of the input. Spark resamples the partition bounds on
    every sort, so the result is materialized on shared storage.
    """
    range_size = max(
        group_limit(df.sparkSession) // _RANGES_PER_FULL_GROUP,
        math.isqrt(estimated_rows),
    )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = write_table(
        sorted_df.withColumn("_position", F.monotonically_increasing_id())
    )
    return materialized.withColumn("_range", floor_div(F.col("_position"), range_size))


def _broadcast(table: pa.Table, source_df: DataFrame) -> DataFrame:
    return F.broadcast(source_df.sparkSession.createDataFrame(table, source_df.schema))
