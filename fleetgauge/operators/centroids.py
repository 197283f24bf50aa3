"""t-digests (Dunning and Ertl) as plain arrays of centroids, built with ranking and grouping.

A digest is a row with ``sample_count``, ``min_value``, ``max_value``, ``means`` and ``weights``.
Unlike a binary sketch, any tool can read it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import clamp, floor_div
from fleetgauge.operators.skew import split_hot_keys

COMPRESSION = 100

_DIGESTS_PER_MERGE = 1000


def build_digests(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    row_id: str,
    compression: int = COMPRESSION,
) -> DataFrame:
    """Build one digest per group. Hot keys are salted by ``row_id`` and merged afterwards."""
    points = df.select(
        *keys,
        row_id,
        F.lit(1).cast("long").alias("weight"),
        *[F.col(value).alias(name) for name in ("mean", "min_value", "max_value")],
    )
    split = split_hot_keys(points, keys)

    def compress_salted(hot_df: DataFrame) -> DataFrame:
        num_salts = split.hot_groups.agg(F.max("_pieces")).first()[0]
        return _compress_as_tree(
            split.dealt_out(hot_df, [row_id]), keys, num_salts, compression
        )

    return split.apply(
        lambda light_df: _compress(light_df, keys, compression), compress_salted
    )


def merge_digests(
    digests: DataFrame,
    keys: Sequence[str],
    digest_id: str,
    compression: int = COMPRESSION,
) -> DataFrame:
    """Merge the digests of each group. ``digest_id`` identifies a digest within its group."""
    num_salts = max(1, math.ceil(digests.count() / _DIGESTS_PER_MERGE))
    salted_df = digests.withColumn(
        "_piece", F.pmod(F.xxhash64(digest_id), F.lit(num_salts))
    )
    return _compress_as_tree(
        _explode_centroids(salted_df), keys, num_salts, compression
    )


def _compress_as_tree(
    centroids: DataFrame, keys: Sequence[str], num_salts: int, compression: int
) -> DataFrame:
    """Tree-aggregate centroids salted by ``_piece``, with at most ``num_salts`` salts per group."""
    while num_salts > 1:
        centroids = _explode_centroids(
            _compress(centroids, [*keys, "_piece"], compression)
        )
        centroids = centroids.withColumn(
            "_piece", floor_div(F.col("_piece"), _DIGESTS_PER_MERGE)
        )
        num_salts = math.ceil(num_salts / _DIGESTS_PER_MERGE)
    return _compress(centroids, keys, compression)


def _explode_centroids(digests: DataFrame) -> DataFrame:
    pairs = F.inline(F.arrays_zip("means", "weights")).alias("mean", "weight")
    return digests.select("*", pairs).drop("means", "weights", "sample_count")


def _compress(centroids: DataFrame, keys: Sequence[str], compression: int) -> DataFrame:
    """Merge adjacent centroids into at most ``2 * compression`` cells, narrower at the tails."""
    mean, weight = F.col("mean"), F.col("weight")
    by_mean = Window.partitionBy(*keys).orderBy("mean", "weight")
    cum_weight = F.sum(weight).over(
        by_mean.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_weight = F.sum(weight).over(
        by_mean.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    quantile = (cum_weight - weight / 2) / total_weight
    cell = F.floor(compression * (F.asin(2 * quantile - 1) * (2 / math.pi) + 1))
    min_max_aggs = [
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    weighted_mean = clamp(
        F.sum(mean * weight) / F.sum(weight), F.min(mean), F.max(mean)
    )
    return (
        centroids.withColumn("cell", cell)
        .groupBy(*keys, "cell")
        .agg(weighted_mean.alias("mean"), F.sum(weight).alias("weight"), *min_max_aggs)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("sample_count"),
            *min_max_aggs,
            F.sort_array(F.collect_list(F.struct("cell", "mean", "weight"))).alias(
                "cells"
            ),
        )
        .withColumns({"means": F.col("cells.mean"), "weights": F.col("cells.weight")})
        .drop("cells")
    )
