"""Monitor the readings stream for inactive devices and heavy hitters."""

from __future__ import annotations

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.numbers import floor_div
from fleetgauge.settings import Windows, to_millis
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.tables import Folders, KeyedTable
from fleetgauge.sources.workspace import generate_unique_path, run_concurrently, staged
from fleetgauge.streaming.consumer import MicroBatch, Consumer
from fleetgauge.streaming.replay import replay

INACTIVITY_TIMEOUT = Windows().size

# A sketch of this size overestimates counts by less than 0.2% of a day's rows, so every device
# with at least 1% of the rows is reported, and none with less than 0.5%.
MAX_TRACKED_DEVICES = 1536
HEAVY_HITTER_MIN_SHARE = 0.0075

_LAST_SEEN_SCHEMA = "device_id string, last_us bigint"


def inactivity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table with one row per inactivity period; ``resumed_at`` is null while ongoing."""
    schema = "device_id string, silent_since timestamp, resumed_at timestamp"
    partition_spec = Folders.by_date("silent_date", "silent_since")
    return KeyedTable(
        spark, path, schema, ("device_id", "silent_since"), partition_spec
    )


def heavy_hitter_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table with one row per day, so an upsert drops devices that no longer qualify."""
    schema = "day timestamp, day_total bigint, devices array<struct<item: string, count: bigint>>"
    return KeyedTable(
        spark, path, schema, ("day",), Folders.by_date("received_date", "day")
    )


def start_silence_watch(
    consumer: Consumer,
    silences: KeyedTable,
    silent_after: timedelta = INACTIVITY_TIMEOUT,
) -> StreamingQuery:
    """Upsert a row as soon as a device exceeds the inactivity timeout, and again when it resumes.

    Inactivity is measured in fleet-wide arrival time, so device clock skew cannot mask it.
    """
    timeout_us = 1000 * to_millis(silent_after)
    received_us = F.unix_micros("received_at")
    last_us = F.col("last_us")
    next_us = F.col("next_us")

    def process_batch(readings: DataFrame, batch: MicroBatch) -> None:
        prev_clock_us = F.lit(batch.value("now_us", None))
        # No gap within a bucket can exceed the timeout, so only its first and last arrival matter.
        buckets = (
            readings.groupBy(
                "device_id", floor_div(received_us, timeout_us).alias("period")
            )
            .agg(
                F.min(received_us).alias("first_us"),
                F.max(received_us).alias("last_us"),
            )
            .unionByName(
                batch.rows("last_seen", _LAST_SEEN_SCHEMA), allowMissingColumns=True
            )
        )
        window_spec = Window.partitionBy("device_id").orderBy(
            F.asc_nulls_first("period")
        )
        with staged(
            buckets.withColumn("next_us", F.lead("first_us").over(window_spec))
        ) as gaps:
            now_us = gaps.agg(F.max(last_us)).first()[0]
            is_unreported = next_us.isNotNull() | (
                F.coalesce(prev_clock_us, last_us) - last_us <= timeout_us
            )
            exceeds_timeout = F.coalesce(next_us, F.lit(now_us)) - last_us > timeout_us
            changes = gaps.filter(exceeds_timeout & is_unreported).select(
                "device_id",
                F.timestamp_micros(last_us).alias("silent_since"),
                F.timestamp_micros(next_us).alias("resumed_at"),
            )
            run_concurrently(
                batch.spark,
                lambda: silences.upsert(changes),
                lambda: batch.keep_rows(
                    "last_seen", _LAST_SEEN_SCHEMA, gaps.filter(next_us.isNull())
                ),
            )
        batch.keep_value("now_us", now_us)

    return consumer.run(process_batch, _extract_heartbeats)


def start_heavy_device_watch(consumer: Consumer, days: KeyedTable) -> StreamingQuery:
    """Track heavy-hitter devices per UTC day, using one frequent-items sketch per day as state.

    There is no watermark, so rows are counted no matter how late they arrive.
    """
    top_devices = F.call_function(
        "approx_top_k",
        F.col("device_id"),
        F.lit(2 * math.ceil(1 / HEAVY_HITTER_MIN_SHARE)),
        F.lit(MAX_TRACKED_DEVICES),
    )
    heavy_hitters = F.filter(
        "top",
        lambda device: device["count"] >= HEAVY_HITTER_MIN_SHARE * F.col("day_total"),
    )

    def aggregate_by_day(readings: DataFrame) -> DataFrame:
        return (
            _extract_heartbeats(readings)
            .groupBy(F.window("received_at", "24 hours"))
            .agg(F.count("*").alias("day_total"), top_devices.alias("top"))
            .select(
                F.col("window.start").alias("day"),
                "day_total",
                heavy_hitters.alias("devices"),
            )
        )

    return consumer.run_aggregation(
        aggregate_by_day,
        "update",
        lambda updates, _: days.upsert(updates),
        state_partitions=2,
    )


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return all inactivity periods, both ended and ongoing."""
    silences = inactivity_table(spark, generate_unique_path(spark, "silences"))
    job = partial(start_silence_watch, silences=silences)
    replay(_extract_heartbeats(Dataset(spark, data_dir).readings()), "received_at", job)
    return silences.read().drop(silences.folders.name)


def stream_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return each day's heavy-hitter devices."""
    heavy_hitters = heavy_hitter_table(
        spark, generate_unique_path(spark, "heavy-devices")
    )
    job = partial(start_heavy_device_watch, days=heavy_hitters)
    replay(_extract_heartbeats(Dataset(spark, data_dir).readings()), "received_at", job)
    return heavy_hitters.read().select(
        "received_date",
        F.inline("devices").alias("device_id", "estimated_count"),
        "day_total",
    )


def _extract_heartbeats(readings: DataFrame) -> DataFrame:
    """Treat every reading with a device ID as a heartbeat, even if its other fields are invalid."""
    return readings.filter(F.col("device_id").isNotNull()).select(
        "device_id", "received_at"
    )
