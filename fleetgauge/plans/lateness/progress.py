"""Event-time progress reports: watermark lag, delivery delays and dropped events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import nearest_rank
from fleetgauge.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    period_start,
    truncate_to_period,
)
from fleetgauge.operators.selection import order_statistics
from fleetgauge.plans.ingest.events import deduplicate_dead_letters
from fleetgauge.schemas import READING_ORDER
from fleetgauge.settings import Lateness
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.workspace import write_table

DELAY_RANKS = {"median_delay_ms": nearest_rank(0.5), "p95_delay_ms": nearest_rank(0.95)}


def compute_watermark_by_minute(
    readings: DataFrame, lateness: Lateness = Lateness()
) -> DataFrame:
    """Compute each arrival minute's final watermark, its lag, and the device that set it."""
    # The minimum of this struct is the latest event time, with ties broken by earliest arrival.
    sort_key = F.struct(
        (-F.col("event_ms")).alias("negated_ms"), *READING_ORDER, "device_id"
    )
    per_minute = readings.groupBy(_received_minute()).agg(
        F.count("*").alias("reading_count"), F.min(sort_key).alias("leader")
    )
    # An unpartitioned window is safe here: there is one row per minute regardless of input volume.
    leader = F.min("leader").over(Window.orderBy("received_minute"))
    watermark = _watermark(-F.col("leader.negated_ms"), lateness)
    return per_minute.withColumn("leader", leader).select(
        "received_minute",
        "reading_count",
        watermark.alias("watermark_ms"),
        (F.unix_millis("received_minute") + MINUTE_MS - watermark).alias("lag_ms"),
        F.col("leader.device_id").alias("leading_device"),
    )


def compute_watermark_by_partition(
    readings: DataFrame, lateness: Lateness = Lateness()
) -> DataFrame:
    """Compute each topic partition's watermark per minute and flag the slowest partitions."""
    partition_stats = write_table(
        readings.groupBy(_received_minute(), "topic_partition").agg(
            F.count("*").alias("reading_count"), F.max("event_ms").alias("latest_ms")
        )
    )
    # The report is meant to expose idle partitions, so list every partition in every minute.
    partitions = partition_stats.agg(F.collect_set("topic_partition")).scalar()
    partition_minutes = (
        partition_stats.select("received_minute")
        .distinct()
        .withColumn("partitions", partitions)
        .select("received_minute", F.explode("partitions").alias("topic_partition"))
    )
    running_window = Window.partitionBy("topic_partition").orderBy("received_minute")
    slowest_first = Window.partitionBy("received_minute").orderBy(
        F.asc_nulls_first("watermark_ms")
    )
    partition_watermark = F.col("watermark_ms")
    combined_watermark = F.col("combined_watermark_ms")
    return (
        partition_minutes.join(partition_stats, partition_minutes.columns, "left")
        .fillna({"reading_count": 0})
        .withColumn(
            "watermark_ms",
            _watermark(F.max("latest_ms").over(running_window), lateness),
        )
        .withColumn(
            "combined_watermark_ms", F.first(partition_watermark).over(slowest_first)
        )
        .withColumn("holds_back", partition_watermark.eqNullSafe(combined_watermark))
        .drop("latest_ms")
    )


def compute_delivery_delay_stats(
    readings: DataFrame, lateness: Lateness = Lateness()
) -> DataFrame:
    """Compute delivery delay statistics per device. Fast device clocks can give negative delays."""
    delay = F.col("delay_ms")
    threshold_ms = lateness.due_after_ms
    return order_statistics(
        readings.withColumn(
            "delay_ms", F.unix_millis("received_at") - F.col("event_ms")
        ),
        ["device_id"],
        "delay_ms",
        DELAY_RANKS,
        F.count("*").alias("reading_count"),
        F.min(delay).alias("min_delay_ms"),
        F.max(delay).alias("max_delay_ms"),
        F.count_if(delay > threshold_ms).alias("behind_count"),
        F.count_if(delay < -threshold_ms).alias("ahead_count"),
    ).select(
        "device_id",
        "reading_count",
        "min_delay_ms",
        *DELAY_RANKS,
        "max_delay_ms",
        "behind_count",
        "ahead_count",
    )


def count_dead_letters_by_hour(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters per device and event-time hour, and report their maximum delay."""
    delay = F.unix_millis("first_received_at") - F.col("event_ms")
    return (
        deduplicate_dead_letters(dead_letters)
        .groupBy(
            "device_id", period_start(F.col("event_ms"), HOUR_MS).alias("event_hour")
        )
        .agg(
            F.count("*").alias("event_count"),
            F.sum("delivery_count").alias("delivery_count"),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def watermark_lag_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report watermark progress over the archive, for a lag chart."""
    return compute_watermark_by_minute(Dataset(spark, data_dir).valid_readings())


def partition_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which partitions would delay results under a minimum-across-partitions watermark."""
    return compute_watermark_by_partition(Dataset(spark, data_dir).valid_readings())


def device_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's delivery delays, to distinguish network latency from clock skew."""
    return compute_delivery_delay_stats(Dataset(spark, data_dir).valid_readings())


def late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events dropped by the lateness cutoff, per device and hour."""
    return count_dead_letters_by_hour(Dataset(spark, data_dir).dead_letters())


def _received_minute() -> Column:
    return truncate_to_period("received_at", MINUTE_MS).alias("received_minute")


def _watermark(latest_ms: Column, lateness: Lateness) -> Column:
    """Return the latest event time that is considered complete (inclusive)."""
    return latest_ms - lateness.due_after_ms - 1
