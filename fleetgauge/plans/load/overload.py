"""Load reports from stored metrics: overload episodes and the fleet's distribution by load band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import clamp, floor_div, is_finite
from fleetgauge.operators.ranking import newest_window_end
from fleetgauge.operators.series import with_run_id
from fleetgauge.sources.dataset import Dataset

OVERLOAD_THRESHOLD = 90.0
BAND_WIDTH = 10
BAND_COUNT = 10


def find_overload_episodes(
    metrics: DataFrame, threshold: float = OVERLOAD_THRESHOLD
) -> DataFrame:
    """Find runs of consecutive minutes in which a device's p95 was at or above the threshold."""
    p95 = F.col("percentile95")
    return (
        with_run_id(metrics.filter(is_finite(p95) & (p95 >= threshold)))
        .groupBy("device_id", "run")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("window_count"),
            F.max(p95).alias("peak_p95"),
            F.min_by("window_end", F.struct(-p95, "window_end")).alias(
                "peak_window_end"
            ),
        )
        .withColumn("ongoing", F.col("last_window_end") == newest_window_end(metrics))
        .drop("run")
    )


def count_devices_by_load_band(metrics: DataFrame) -> DataFrame:
    """Count devices per window and load band, clamping out-of-range values to the outer bands."""
    last_band_start = (BAND_COUNT - 1) * BAND_WIDTH
    clamped_p95 = clamp(F.col("percentile95"), F.lit(0), F.lit(last_band_start)).cast(
        "int"
    )
    counts = [
        F.count_if(floor_div(clamped_p95, BAND_WIDTH) == band)
        for band in range(BAND_COUNT)
    ]
    return (
        metrics.filter(is_finite("percentile95"))
        .groupBy("window_end")
        .agg(F.count("*").alias("total"), F.array(*counts).alias("counts"))
        .select(
            "window_end", "total", F.posexplode("counts").alias("band", "device_count")
        )
        .select(
            "window_end",
            (F.col("band") * BAND_WIDTH).alias("band_start"),
            "device_count",
            (F.col("device_count") / F.col("total")).alias("device_share"),
        )
    )


def overload_episodes(
    spark: SparkSession, data_dir: str, threshold: float = OVERLOAD_THRESHOLD
) -> DataFrame:
    """Report the timing, duration and peak of each device's overload episodes."""
    return find_overload_episodes(Dataset(spark, data_dir).by_device(), threshold)


def fleet_p95_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of a heat map of fleet load over time."""
    return count_devices_by_load_band(Dataset(spark, data_dir).by_window())
