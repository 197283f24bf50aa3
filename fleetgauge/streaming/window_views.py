"""Alternative outputs for sliding percentiles: provisional, final, fleet-wide and changelog."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.validity import is_valid_event
from fleetgauge.schemas import EVENT_COLUMNS, METRIC_KEY, READING_ORDER
from fleetgauge.settings import JobSettings, Lateness
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import DAILY_PARTITIONING
from fleetgauge.sources.tables import BatchLog, KeyedTable
from fleetgauge.sources.workspace import cached, generate_unique_path, run_concurrently
from fleetgauge.streaming.consumer import MicroBatch, Consumer
from fleetgauge.streaming.live_windows import LiveWindows
from fleetgauge.streaming.replay import replay

FLEET_RESULTS_SCHEMA = "window_start timestamp, window_end timestamp, sample_count bigint, percentile95 double"
WINDOW_RESULTS_SCHEMA = f"device_id string, {FLEET_RESULTS_SCHEMA}"
FIRINGS_SCHEMA = "device_id string, window_end timestamp, revision int, sample_count bigint, percentile95 double"


def preview_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores provisional results."""
    return KeyedTable(
        spark, path, WINDOW_RESULTS_SCHEMA, METRIC_KEY, DAILY_PARTITIONING
    )


def start_final_windows(
    consumer: Consumer,
    output: BatchLog,
    settings: JobSettings = JobSettings(),
    pooled: bool = False,
) -> StreamingQuery:
    """Append each window of a reading stream once, when it expires and its result is final.

    If ``pooled`` is true, readings are aggregated across all devices.
    """
    total_lateness = settings.lateness.out_of_order + settings.lateness.allowed
    return _start(
        consumer,
        replace(settings, lateness=Lateness(total_lateness, allowed=timedelta(0))),
        lambda live_windows, batch: output.append(
            live_windows.fired_or_revised(), batch.label
        ),
        pooled,
    )


def start_preview(
    consumer: Consumer, preview: KeyedTable, settings: JobSettings = JobSettings()
) -> StreamingQuery:
    """Overwrite ``preview`` on each micro-batch of readings with the windows that have not fired."""
    return _start(
        consumer,
        replace(settings, lateness=replace(settings.lateness, allowed=timedelta(0))),
        lambda live_windows, _: preview.replace(live_windows.still_open()),
    )


def start_changelog(
    consumer: Consumer, changelog: BatchLog, settings: JobSettings = JobSettings()
) -> StreamingQuery:
    """Append a changelog row when a window fires and for each late reading that updates it."""
    return _start(
        consumer,
        settings,
        lambda live_windows, batch: changelog.append(
            live_windows.firings(), batch.label
        ),
    )


def stream_final_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return only final window results, without revisions."""
    output = BatchLog(
        spark, generate_unique_path(spark, "final-windows"), WINDOW_RESULTS_SCHEMA
    )
    start_job = partial(start_final_windows, output=output)
    replay(Dataset(spark, data_dir).readings(), "received_at", start_job)
    return output.read()


def stream_fleet_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return the fleet-wide p95 as a live dashboard would have shown it."""
    output = BatchLog(
        spark, generate_unique_path(spark, "fleet-p95"), FLEET_RESULTS_SCHEMA
    )
    start_job = partial(start_final_windows, output=output, pooled=True)
    replay(Dataset(spark, data_dir).readings(), "received_at", start_job)
    return output.read()


def stream_open_windows_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into a preview table and return the windows that remain open."""
    preview = preview_table(spark, generate_unique_path(spark, "preview"))
    start_job = partial(start_preview, preview=preview)
    replay(Dataset(spark, data_dir).readings(), "received_at", start_job)
    return preview.read().drop(preview.folders.name)


def stream_window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return the changelog of every window's results."""
    changelog = BatchLog(
        spark, generate_unique_path(spark, "changelog"), FIRINGS_SCHEMA
    )
    start_job = partial(start_changelog, changelog=changelog)
    replay(Dataset(spark, data_dir).readings(), "received_at", start_job)
    return changelog.read()


def _start(
    consumer: Consumer,
    settings: JobSettings,
    publish: Callable[[LiveWindows, MicroBatch], None],
    pooled: bool = False,
) -> StreamingQuery:
    def prepare_readings(stream_df: DataFrame) -> DataFrame:
        readings_df = stream_df.filter(is_valid_event()).select(
            *READING_ORDER, *EVENT_COLUMNS
        )
        return readings_df.withColumn("device_id", F.lit("")) if pooled else readings_df

    def process_batch(readings_df: DataFrame, batch: MicroBatch) -> None:
        with cached(readings_df), LiveWindows(
            readings_df, READING_ORDER, batch, settings
        ) as live_windows:
            run_concurrently(
                batch.spark, partial(publish, live_windows, batch), live_windows.hand_on
            )

    return consumer.run(process_batch, prepare_readings)
