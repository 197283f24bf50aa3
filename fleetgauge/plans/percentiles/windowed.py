"""Sliding-window percentiles over stored events, with no lateness cutoff."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from fleetgauge.functions import sketches
from fleetgauge.functions.numbers import (
    interpolate,
    is_finite,
    nearest_rank,
    neighbour_ranks,
)
from fleetgauge.functions.times import millis_to_wall_clock, ntz_to_epoch_millis
from fleetgauge.functions.windows import (
    explode_windows,
    first_ending_after,
    window_bounds,
)
from fleetgauge.operators.decoding import decode_valid_events
from fleetgauge.operators.ranking import TOP_SIZE, top_n_per_window
from fleetgauge.operators.selection import order_statistics
from fleetgauge.operators.sliding import as_samples, sliding_estimates, sliding_exact
from fleetgauge.operators.sweep import Measure
from fleetgauge.settings import JobSettings, Windows
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.workspace import write_table

DEFAULT_FRACTIONS = (0.5, 0.9, 0.95, 0.99)

# 2**14 HyperLogLog registers give a relative standard error of 0.8 %.
_DEVICE_SKETCH_BITS = 14


@dataclass(frozen=True)
class QuantileReport:
    """Configuration for a windowed quantile: source table, columns, windows and fraction."""

    table: str = "events"
    key: str = "event_type"
    time: str = "ts"
    measure: str = "value"
    windows: Windows = Windows(size=timedelta(hours=24), slide=timedelta(hours=1))
    fraction: float = 0.95


def compute_exact_percentiles(
    events: DataFrame, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Compute the exact nearest-rank and interpolated percentiles per device and window."""
    lower, upper = neighbour_ranks(settings.fraction)
    ranks = {
        "percentile95": nearest_rank(settings.fraction),
        "lower": lower,
        "upper": upper,
    }
    samples = as_samples(events, settings.windows)
    percentiles = sliding_exact(
        samples, "device_id", settings.windows, Measure("sample_count", ranks)
    )
    interpolated = interpolate(
        settings.fraction, F.col("sample_count"), F.col("lower"), F.col("upper")
    )
    return percentiles.select(
        "device_id",
        *window_bounds(settings.windows),
        "sample_count",
        "percentile95",
        interpolated.alias("p95_interpolated"),
    )


def estimate_percentiles(
    events: DataFrame,
    fractions: Sequence[float] = DEFAULT_FRACTIONS,
    windows: Windows = Windows(),
) -> DataFrame:
    """Estimate percentiles per device and window, in columns such as ``p50`` and ``p99_9``."""
    ranks = {f"p{100 * q:g}".replace(".", "_"): nearest_rank(q) for q in fractions}
    samples = as_samples(events, windows)
    estimates = sliding_estimates(
        samples, "device_id", windows, Measure("sample_count", ranks)
    )
    return estimates.select(
        "device_id", *window_bounds(windows), "sample_count", *ranks
    )


def compute_fleet_percentiles(
    events: DataFrame, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Estimate the fleet-wide percentile of each window by merging per-slide sketches."""
    return (
        as_samples(events, settings.windows)
        .groupBy("first_window", "last_window")
        .agg(
            sketches.build_sketch("value").alias("sketch"),
            F.max("value").alias("max_usage"),
        )
        .select("sketch", "max_usage", explode_windows())
        .groupBy("window")
        .agg(
            sketches.merge_sketches("sketch").alias("sketch"),
            F.max("max_usage").alias("max_usage"),
        )
        .select(
            *window_bounds(settings.windows),
            sketches.sketch_count("sketch").alias("sample_count"),
            "max_usage",
            sketches.sketch_quantile("sketch", settings.fraction).alias("percentile95"),
        )
    )


def count_active_devices(events: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return the exact reading count and approximate distinct device count per window."""
    # Hash the device ID because the sketch ignores empty strings.
    device_sketch = F.hll_sketch_agg(F.xxhash64("device_id"), _DEVICE_SKETCH_BITS)
    return (
        as_samples(events, windows)
        .groupBy("first_window", "last_window")
        .agg(F.count("*").alias("count"), device_sketch.alias("devices"))
        .select("count", "devices", explode_windows())
        .groupBy("window")
        .agg(
            F.sum("count").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("active_devices"),
        )
        .select(*window_bounds(windows), "reading_count", "active_devices")
    )


def compute_windowed_quantile(df: DataFrame, report: QuantileReport) -> DataFrame:
    """Compute the report's quantile. Window bounds match the time column's type (LTZ or NTZ)."""
    event_time = F.col(report.time)
    value = F.col(report.measure).cast("double")
    if isinstance(df.schema[report.time].dataType, TimestampNTZType):
        epoch_ms = ntz_to_epoch_millis(event_time)
        to_timestamp = millis_to_wall_clock
    else:
        epoch_ms = F.unix_millis(event_time)
        to_timestamp = F.timestamp_millis
    valid_events = df.filter(
        F.col(report.key).isNotNull() & event_time.isNotNull() & is_finite(value)
    ).select(
        F.col(report.key).alias("key"), epoch_ms.alias("event_ms"), value.alias("value")
    )
    samples = as_samples(valid_events, report.windows, value="value")
    measure = Measure("sample_count", {"quantile_value": nearest_rank(report.fraction)})
    estimates = sliding_estimates(samples, "key", report.windows, measure)
    return estimates.select(
        F.col("key").alias(report.key),
        *window_bounds(report.windows, to_timestamp),
        "sample_count",
        "quantile_value",
    )


def compute_latest_top_devices(
    events: DataFrame, n: int = TOP_SIZE, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return the top ``n`` devices in the latest non-empty window that is due.

    The first pass over the events finds that window and the ``received_at`` range of its samples.
    The second pass reads only that range.
    """
    windows = settings.windows
    samples = as_samples(events, windows)
    # An unpartitioned window is safe: there is one row per slide regardless of event volume.
    max_event_ms = F.max(F.max("event_ms")).over(Window.partitionBy())
    first_pending = first_ending_after(
        max_event_ms - settings.lateness.due_after_ms, windows
    )
    received_us = F.unix_micros("received_at")
    latest_window_row = (
        samples.groupBy("first_window", "last_window")
        .agg(
            first_pending.alias("first_pending"),
            F.min(received_us).alias("from_us"),
            F.max(received_us).alias("until_us"),
        )
        .select("*", explode_windows())
        .filter("window < first_pending")
        .groupBy("window")
        .agg(F.min("from_us"), F.max("until_us"))
        .orderBy(F.desc("window"))
        .first()
    )
    latest_window, *received_range_us = (
        F.lit(value).cast("long") for value in latest_window_row or [None] * 3
    )

    samples_in_range = samples.filter(
        F.col("received_at").between(*map(F.timestamp_micros, received_range_us))
    )
    window_samples = samples_in_range.filter(
        latest_window.between(F.col("first_window"), F.col("last_window"))
    )
    per_device = order_statistics(
        write_table(window_samples.select("device_id", "value")),
        ["device_id"],
        "value",
        {"percentile95": nearest_rank(settings.fraction)},
        F.count("*").alias("sample_count"),
    )
    metrics = per_device.withColumn("window", latest_window.cast("long")).select(
        "device_id", *window_bounds(windows), "sample_count", "percentile95"
    )
    return top_n_per_window(metrics, n).select("top_rank", *metrics.columns)


def sliding_p95_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's exact p95 per device and window, the baseline for all estimates."""
    return compute_exact_percentiles(Dataset(spark, data_dir).valid_readings())


def sliding_quantiles_approx(
    spark: SparkSession, data_dir: str, fractions: Sequence[float] = DEFAULT_FRACTIONS
) -> DataFrame:
    """Estimate the archive's percentiles per device and window, with bounded memory per window."""
    return estimate_percentiles(Dataset(spark, data_dir).valid_readings(), fractions)


def fleet_sliding_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's fleet-wide p95 per window, weighting all readings equally."""
    return compute_fleet_percentiles(Dataset(spark, data_dir).valid_readings())


def active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active device count per window, which drives state and serving table size."""
    return count_active_devices(Dataset(spark, data_dir).valid_readings())


def configured_window_quantile(
    spark: SparkSession, data_dir: str, report: QuantileReport = QuantileReport()
) -> DataFrame:
    """Compute a windowed quantile over the table configured in a :class:`QuantileReport`."""
    return compute_windowed_quantile(
        Dataset(spark, data_dir).table(report.table), report
    )


def hottest_devices_now(
    spark: SparkSession, data_dir: str, n: int = TOP_SIZE
) -> DataFrame:
    """Decode raw messages and return the current top ``n`` devices by load in a single batch."""
    return compute_latest_top_devices(
        decode_valid_events(Dataset(spark, data_dir).messages()), n
    )
