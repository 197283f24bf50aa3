"""Detect 30-minute windows in which a device's load deviates from its daily seasonal baseline.

All estimates use medians, so the anomalies themselves do not shift the baseline. Scores are scaled
by each device's own variability: a stable device can be flagged well below any fixed threshold,
and drops are scored the same way as spikes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_div, nearest_rank
from fleetgauge.functions.times import DAY_MS, MINUTE_MS
from fleetgauge.operators.selection import order_statistics
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.workspace import write_table

ANOMALY_SCORE_THRESHOLD = 4.0

_WINDOW_MS = 30 * MINUTE_MS
_SLOTS_PER_DAY = DAY_MS // _WINDOW_MS
_NEIGHBOUR_SLOTS = 2
_MIN_BASELINE_WINDOWS = 4
# In percentage points. Without this floor, any change would flag a device with constant usage.
_MIN_SIGMA = 2.0
# Converts a median absolute deviation to a standard deviation, assuming normally distributed noise.
_MAD_TO_SIGMA = 1.4826


def compute_window_medians(readings: DataFrame) -> DataFrame:
    """Compute the median usage per device and 30-minute window, with its time-of-day ``slot``."""
    return order_statistics(
        readings.withColumn("window", floor_div(F.col("event_ms"), _WINDOW_MS)),
        ["device_id", "window"],
        "cpu_usage",
        {"median_usage": nearest_rank(0.5)},
        F.count("*").alias("sample_count"),
    ).withColumn("slot", F.pmod("window", F.lit(_SLOTS_PER_DAY)))


def compute_seasonal_baseline(window_medians: DataFrame) -> DataFrame:
    """Compute the ``expected_usage`` per device and slot.

    A slot with enough days of history uses its own median, so a nightly job counts as normal.
    Otherwise it is pooled with its neighbouring slots, and omitted if there is still too little data.
    """
    offsets = F.explode(F.sequence(F.lit(-_NEIGHBOUR_SLOTS), F.lit(_NEIGHBOUR_SLOTS)))
    pooled = F.col("median_usage")
    same_slot = F.when(F.col("shift") == 0, pooled)
    estimates = [
        F.when(F.count(v) >= _MIN_BASELINE_WINDOWS, F.median(v))
        for v in (same_slot, pooled)
    ]
    return (
        window_medians.withColumn("shift", offsets)
        .withColumn(
            "slot", F.pmod(F.col("slot") + F.col("shift"), F.lit(_SLOTS_PER_DAY))
        )
        .groupBy("device_id", "slot")
        .agg(F.coalesce(*estimates).alias("expected_usage"))
        .filter(F.col("expected_usage").isNotNull())
    )


def score_windows(window_medians: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``score``, a signed robust z-score of each window against the device's baseline.

    Every window is scored. Slots without a baseline fall back to the device's overall median.
    """
    by_device = Window.partitionBy("device_id")
    residual = F.col("median_usage") - F.col("expected_usage")
    raw_sigma = _MAD_TO_SIGMA * F.median(F.abs(residual)).over(by_device)
    sigma = F.greatest(raw_sigma, F.lit(_MIN_SIGMA))
    # A window with fewer readings than is usual for its device has a noisier median.
    variance_scale = F.greatest(
        F.median("sample_count").over(by_device) / F.col("sample_count"), F.lit(1.0)
    )
    expected = F.coalesce("expected_usage", F.median("median_usage").over(by_device))
    return (
        window_medians.join(baseline, ["device_id", "slot"], "left")
        .withColumn("expected_usage", expected)
        .withColumn("score", residual / (sigma * F.sqrt(variance_scale)))
    )


def find_anomalous_windows(
    readings: DataFrame, flag_from: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Return the 30-minute windows whose absolute anomaly score is at least ``flag_from``."""
    window_medians = write_table(compute_window_medians(readings))
    score = F.col("score")
    start_ms = F.col("window") * _WINDOW_MS
    return (
        score_windows(window_medians, compute_seasonal_baseline(window_medians))
        .filter(F.abs(score) >= flag_from)
        .select(
            "device_id",
            F.timestamp_millis(start_ms).alias("window_start"),
            F.timestamp_millis(start_ms + _WINDOW_MS).alias("window_end"),
            "sample_count",
            "median_usage",
            "expected_usage",
            "score",
            F.when(score > 0, "above").otherwise("below").alias("direction"),
        )
    )


def detect_load_anomalies(
    spark: SparkSession, data_dir: str, flag_from: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Find the archive's 30-minute windows in which a device deviated from its baseline."""
    return find_anomalous_windows(Dataset(spark, data_dir).valid_readings(), flag_from)
