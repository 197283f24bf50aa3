"""Serving table lookups by device and by window."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import MINUTE_MS, period_number
from fleetgauge.operators.ranking import newest_window_end
from fleetgauge.operators.scans import with_row_number
from fleetgauge.operators.series import end_minute
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.schemas import METRIC_COLUMNS, METRIC_VALUE_COLUMNS
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.tables import Table
from fleetgauge.sources.workspace import write_table

EXAMPLE_DEVICE = "device-7"
EXAMPLE_WINDOW_END = datetime(2025, 3, 10, 1, 45, tzinfo=UTC)


def get_latest_for_device(metrics: DataFrame, device_id: str) -> DataFrame:
    """Return the row for a device's latest window, or no rows if the device is unknown."""
    return (
        metrics.filter(F.col("device_id") == device_id)
        .orderBy(F.desc("window_end"))
        .limit(1)
    )


def get_latest_per_device(metrics: DataFrame) -> DataFrame:
    """Return the row for each device's latest window."""
    latest_values = [
        F.max_by(name, "window_end").alias(name)
        for name in ("window_end", *METRIC_VALUE_COLUMNS)
    ]
    return metrics.groupBy("device_id").agg(*latest_values).select(*METRIC_COLUMNS)


def look_up_device(table: Table, device_id: str) -> DataFrame:
    """Apply :func:`get_latest_for_device` from newest data to oldest, stopping at the first match."""
    *newer_readers, oldest_reader = table.newest_first()
    for reader in newer_readers:
        if not (latest := get_latest_for_device(reader(), device_id)).isEmpty():
            return latest.select(*METRIC_COLUMNS)
    return get_latest_for_device(oldest_reader(), device_id).select(*METRIC_COLUMNS)


def look_up_devices(table: Table, devices: DataFrame) -> DataFrame:
    """Look up the latest row for each distinct ``device_id``; a batched :func:`look_up_device`."""
    results = []
    for reader in table.newest_first():
        matched = reader().join(broadcast_if_small(devices), "device_id")
        results.append(write_table(get_latest_per_device(matched)))
        devices = devices.join(results[-1], "device_id", "left_anti")
        if devices.isEmpty():
            break
    return reduce(DataFrame.union, results)


def get_device_history(metrics: DataFrame, device_id: str) -> DataFrame:
    """Return a device's windows ranked by recency, with the p95 change from the previous minute."""
    window_spec = Window.partitionBy("device_id").orderBy(F.desc("window_end"))
    finite_p95 = F.when(is_finite("percentile95"), F.col("percentile95"))
    is_consecutive = F.lead(end_minute()).over(window_spec) == end_minute() - 1
    return metrics.filter(F.col("device_id") == device_id).select(
        F.row_number().over(window_spec).cast("long").alias("recency"),
        *METRIC_COLUMNS,
        F.when(is_consecutive, finite_p95 - F.lead(finite_p95).over(window_spec)).alias(
            "p95_change"
        ),
    )


def get_window_rows(metrics: DataFrame, window_end: datetime) -> DataFrame:
    """Return one window's rows, numbered in storage order (``device_id`` descending)."""
    window_metrics = metrics.filter(F.col("window_end") == F.lit(window_end))
    numbered = with_row_number(
        window_metrics, ["window_end"], [F.desc("device_id")], "row_in_window"
    )
    return numbered.select("row_in_window", *METRIC_COLUMNS)


def get_latest_window(metrics: DataFrame) -> DataFrame:
    """Return one row with the latest window end and its device count, or null and 0 if empty."""
    return metrics.filter(F.col("window_end") == newest_window_end(metrics)).agg(
        F.max("window_end").alias("latest_window_end"),
        F.count("*").alias("device_count"),
    )


def device_latest_lookup(
    spark: SparkSession, data_dir: str, device_id: str = EXAMPLE_DEVICE
) -> DataFrame:
    """Return the latest stored result for one device."""
    return look_up_device(Dataset(spark, data_dir).device_table(), device_id)


def latest_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest stored result and its lag behind the fleet's latest window."""
    metrics = Dataset(spark, data_dir).by_device()
    lag_minutes = period_number(newest_window_end(metrics), MINUTE_MS) - end_minute()
    return get_latest_per_device(metrics).withColumn("minutes_behind", lag_minutes)


def device_history(
    spark: SparkSession, data_dir: str, device_id: str = EXAMPLE_DEVICE
) -> DataFrame:
    """Return the stored time series for one device."""
    return get_device_history(Dataset(spark, data_dir).by_device(), device_id)


def metrics_at_window_end(
    spark: SparkSession, data_dir: str, window_end: datetime = EXAMPLE_WINDOW_END
) -> DataFrame:
    """Return the stored results for all devices in one window."""
    metrics = Dataset(spark, data_dir).window_table().read_around(window_end)
    return get_window_rows(metrics, window_end)


def latest_window_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored window end and its device count."""
    return get_latest_window(Dataset(spark, data_dir).window_table().read_newest())
