"""Per-device load baselines, computed by iteratively removing outliers (sigma clipping)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.chunks import map_chunks
from fleetgauge.operators.skew import broadcast_if_small, split_hot_keys
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.workspace import staged, write_table

CLIP_SIGMAS = 3
MAX_PASSES = 10

# Prevents floating-point error from clipping the values of a device with constant usage.
_CLIP_TOLERANCE = 1e-9
_CLIPPED_STATS_SCHEMA = (
    "device_id string, reading_count bigint, kept_count bigint, clip_rounds int, "
    "mean double, deviation double"
)


def compute_clipped_baselines(readings: DataFrame) -> DataFrame:
    """Compute each device's sigma-clipped mean usage and an alert threshold above it.

    A regular device is shuffled once and runs all its passes in a single task. The readings of a
    hot key stay distributed across partitions, and each pass over them is an aggregation.
    """
    usage = readings.select("device_id", "cpu_usage")
    clipped = split_hot_keys(usage, ["device_id"]).apply(
        _clip_in_chunks, _clip_by_aggregating
    )
    return clipped.select(
        "device_id",
        "reading_count",
        "kept_count",
        "clip_rounds",
        F.col("mean").alias("baseline_mean"),
        (F.col("mean") + CLIP_SIGMAS * F.col("deviation")).alias("alert_level"),
    )


def device_baseline_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline and an alert threshold for each device in the archive."""
    return compute_clipped_baselines(Dataset(spark, data_dir).valid_readings())


def _clip_bounds(mean: Column, stddev: Column) -> tuple[Column, Column]:
    margin = CLIP_SIGMAS * stddev + _CLIP_TOLERANCE
    return mean - margin, mean + margin


def _clip_in_chunks(usage: DataFrame) -> DataFrame:
    return map_chunks(usage, ["device_id"], _clip_chunk, _CLIPPED_STATS_SCHEMA)


def _clip_chunk(chunk: pa.Table) -> pa.Table:
    encoded_ids = chunk["device_id"].combine_chunks().dictionary_encode()
    device_idx = encoded_ids.indices.to_numpy()
    values = chunk["cpu_usage"].to_numpy()
    reading_count = np.bincount(device_idx)
    clip_rounds = np.zeros(len(reading_count), np.int32)
    for iteration in range(1, MAX_PASSES + 2):
        kept_count = np.bincount(device_idx)
        mean = np.bincount(device_idx, values) / kept_count
        abs_deviation = np.abs(values - mean[device_idx])
        stddev = np.sqrt(np.bincount(device_idx, abs_deviation**2) / kept_count)
        is_outlier = abs_deviation > CLIP_SIGMAS * stddev[device_idx] + _CLIP_TOLERANCE
        if iteration > MAX_PASSES or not is_outlier.any():
            break
        clip_rounds[device_idx[is_outlier]] = iteration
        device_idx = device_idx[~is_outlier]
        values = values[~is_outlier]
    return pa.table(
        {
            "device_id": encoded_ids.dictionary,
            "reading_count": reading_count,
            "kept_count": kept_count,
            "clip_rounds": clip_rounds,
            "mean": mean,
            "deviation": stddev,
        }
    )


def _clip_by_aggregating(usage: DataFrame) -> DataFrame:
    """Sigma-clip with one aggregation per pass.

    A device's retained values always form an interval, so each pass only narrows its two bounds.
    """
    value = F.col("cpu_usage")
    low = F.col("low")
    high = F.col("high")
    lower_limit, upper_limit = _clip_bounds(F.avg(value), F.stddev_pop(value))
    agg_exprs = [
        F.count("*").alias("kept_count"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("deviation"),
        F.greatest(lower_limit, F.min(value)).alias("low"),
        F.least(upper_limit, F.max(value)).alias("high"),
        ((F.min(value) < lower_limit) | (F.max(value) > upper_limit)).alias(
            "has_outlier"
        ),
    ]
    with staged(usage) as readings:
        initial = readings.groupBy("device_id").agg(
            F.count("*").alias("reading_count"), *agg_exprs
        )
        state = write_table(initial.withColumn("clip_rounds", F.lit(0)))
        for iteration in range(1, MAX_PASSES + 1):
            unconverged = state.filter("has_outlier")
            if unconverged.isEmpty():
                break
            clipped = (
                readings.join(broadcast_if_small(unconverged), "device_id")
                .filter(value.between(low, high))
                .groupBy("device_id", "reading_count")
                .agg(*agg_exprs, F.lit(iteration).alias("clip_rounds"))
            )
            state = write_table(
                state.filter(~F.col("has_outlier")).unionByName(clipped)
            )
    return state.drop("low", "high", "has_outlier")
