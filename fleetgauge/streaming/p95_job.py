"""Main streaming job: writes sliding percentiles, dead letters and quarantined messages."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import schemas
from fleetgauge.functions.windows import explode_windows, window_bounds
from fleetgauge.functions.wire import encode_event
from fleetgauge.operators.decoding import (
    select_accepted,
    decode,
    select_rejected,
    decode_valid_events,
)
from fleetgauge.operators.event_clock import classify_lateness, compute_event_clock
from fleetgauge.operators.sliding import as_samples
from fleetgauge.plans.upkeep.corrections import reconcile
from fleetgauge.settings import JobSettings, Windows
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import (
    DAILY_PARTITIONING,
    HOURLY_PARTITIONING,
    ServingTables,
)
from fleetgauge.sources.tables import BatchLog, Folders
from fleetgauge.sources.topics import LetterTopic
from fleetgauge.sources.workspace import cached, generate_unique_path, run_concurrently
from fleetgauge.streaming.consumer import MicroBatch, Consumer
from fleetgauge.streaming.intake import archive_table, extract_valid_readings
from fleetgauge.streaming.live_windows import LiveWindows
from fleetgauge.streaming.replay import replay

_WRITES_SCHEMA = f"{schemas.METRIC_WRITES_SCHEMA}, sample_count bigint"


@dataclass(frozen=True)
class JobOutputs:
    """Output sinks of the main job. Downstream streams can consume ``write_log``.

    If ``archive`` is set, valid messages are stored there and :meth:`correct` needs no other input.
    """

    tables: ServingTables
    write_log: BatchLog
    dead_letters: BatchLog | LetterTopic
    quarantine: BatchLog
    archive: BatchLog | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        partition_spec: Folders = HOURLY_PARTITIONING,
    ) -> JobOutputs:
        """Build the outputs under ``root``, in a layout that can be read as a :class:`Dataset`."""
        return cls(
            ServingTables.at(spark, root, partition_spec),
            BatchLog(spark, f"{root}/metric_writes.parquet", _WRITES_SCHEMA),
            BatchLog(
                spark, f"{root}/late_messages.parquet", schemas.DEAD_LETTERS_SCHEMA
            ),
            BatchLog(
                spark, f"{root}/quarantined_messages.parquet", schemas.QUARANTINE_SCHEMA
            ),
        )

    def correct(self, settings: JobSettings = JobSettings()) -> DataFrame:
        """Recompute all windows affected by dead letters from the archive and return a report."""
        if self.archive is None:
            raise ValueError("a job that keeps no archive cannot correct itself")
        return reconcile(
            self.dead_letters.read(), self.archive.read(), self.tables, settings
        )


def start_p95_job(
    consumer: Consumer, outputs: JobOutputs, settings: JobSettings = JobSettings()
) -> StreamingQuery:
    """Start a query that upserts each device's sliding percentile into both serving tables.

    A window is written when it fires and updated for late events until it expires. Events whose
    windows have all expired are dead-lettered, and invalid messages are quarantined.
    """

    def publish_metrics(live_windows: LiveWindows, batch: MicroBatch) -> None:
        writes_df = _to_write_records(
            live_windows.fired_or_revised(),
            batch,
            settings.first_pending(live_windows.clock_ms),
        )
        outputs.write_log.append(writes_df, batch.label)
        # Upsert from the log so both tables get the same estimates and timestamps, even on retry.
        outputs.tables.upsert(outputs.write_log.read(batch.label))

    def quarantine_and_archive(decoded_df: DataFrame, batch: MicroBatch) -> None:
        outputs.quarantine.append(select_rejected(decoded_df), batch.label)
        if outputs.archive:
            outputs.archive.append(extract_valid_readings(decoded_df), batch.label)

    def process_batch(messages_df: DataFrame, batch: MicroBatch) -> None:
        with (
            cached(messages_df) as decoded_df,
            LiveWindows(
                select_accepted(decoded_df), schemas.MESSAGE_ORDER, batch, settings
            ) as live_windows,
        ):
            run_concurrently(
                batch.spark,
                lambda: publish_metrics(live_windows, batch),
                lambda: outputs.dead_letters.append(
                    _build_dead_letters(live_windows.arrivals), batch.label
                ),
                lambda: quarantine_and_archive(decoded_df, batch),
                live_windows.hand_on,
            )

    outputs.tables.create_if_absent()
    return consumer.run(
        process_batch, lambda stream_df: decode(stream_df).drop("message_key")
    )


def start_dead_letter_job(
    consumer: Consumer,
    dead_letters: BatchLog | LetterTopic,
    settings: JobSettings = JobSettings(),
) -> StreamingQuery:
    """Start just the dead-letter branch of :func:`start_p95_job`. Its only state is the event clock."""

    def process_batch(valid_df: DataFrame, batch: MicroBatch) -> None:
        start_ms = batch.value("clock_ms", 0)
        with cached(valid_df) as events_df:
            clock_result = compute_event_clock(
                events_df, schemas.MESSAGE_ORDER, settings.tick_ms, start_ms
            )
            classified_df = classify_lateness(clock_result.events, settings)
            dead_letters.append(_build_dead_letters(classified_df), batch.label)
        batch.keep_value("clock_ms", clock_result.final_ms)

    return consumer.run(
        process_batch,
        lambda stream_df: decode_valid_events(stream_df).drop("message_key"),
    )


def cpu_p95_stream_job(
    spark: SparkSession,
    data_dir: str,
    settings: JobSettings = JobSettings(),
    output: str | None = None,
) -> DataFrame:
    """Replay the stored messages through the main job and return its by-device table."""
    outputs = JobOutputs.at(
        spark, output or generate_unique_path(spark, "p95-job"), DAILY_PARTITIONING
    )
    start_job = partial(start_p95_job, outputs=outputs, settings=settings)
    replay(Dataset(spark, data_dir).messages(), "received_at", start_job)
    return outputs.tables.by_device.read().select(
        "device_id", "window_start", "window_end", "sample_count", "percentile95"
    )


def stream_then_correct_job(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Replay the messages through the main job, then reconcile its tables with its dead letters.

    Returns the by-device table with two extra counts per window: messages aggregated during
    streaming (``streamed_count``) and dead letters that fall in the window (``letter_count``).
    """
    root = generate_unique_path(spark, "corrected-job")
    archive = archive_table(spark, f"{root}/device_readings.parquet")
    outputs = replace(JobOutputs.at(spark, root, DAILY_PARTITIONING), archive=archive)
    start_job = partial(start_p95_job, outputs=outputs, settings=settings)
    replay(Dataset(spark, data_dir).messages(), "received_at", start_job)
    outputs.correct(settings)

    join_keys = list(schemas.METRIC_KEY)
    count_cols = ["streamed_count", "letter_count"]
    streamed_counts_df = (
        outputs.write_log.read()
        .groupBy(join_keys)
        .agg(F.max("sample_count").alias(count_cols[0]))
    )
    return (
        outputs.tables.by_device.read()
        .join(streamed_counts_df, join_keys, "left")
        .join(
            _count_dead_letters_per_window(
                outputs.dead_letters.read(), settings.windows
            ),
            join_keys,
            "left",
        )
        .fillna(0, count_cols)
        .select(
            "device_id",
            "window_start",
            "window_end",
            *count_cols,
            "sample_count",
            "percentile95",
        )
    )


def too_late_stream_job(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Replay the stored messages through the dead-letter branch and return its decoded output."""
    dead_letters = BatchLog(
        spark, generate_unique_path(spark, "dead-letters"), schemas.DEAD_LETTERS_SCHEMA
    )
    start_job = partial(
        start_dead_letter_job, dead_letters=dead_letters, settings=settings
    )
    replay(Dataset(spark, data_dir).messages(), "received_at", start_job)
    return decode_valid_events(dead_letters.read()).select(
        F.col("letter_id").alias("message_id"), *schemas.EVENT_COLUMNS
    )


def _to_write_records(
    results_df: DataFrame, batch: MicroBatch, first_pending_window: int
) -> DataFrame:
    """Add a write ID and processing timestamps. ``written_at`` increases by 1 us per window."""
    now = F.current_timestamp()
    offset_us = first_pending_window - F.col("window")
    return results_df.withColumns(
        {
            "write_id": F.xxhash64("device_id", "window", F.lit(batch.label)),
            "written_at": F.timestamp_micros(F.unix_micros(now) - offset_us),
            "last_updated": now,
        }
    )


def _build_dead_letters(classified_df: DataFrame) -> DataFrame:
    """Encode ``too_late`` events in the wire format, reusing ``message_id`` as ``letter_id``."""
    return classified_df.filter("too_late").withColumns(
        {"letter_id": F.col("message_id"), "payload": encode_event()}
    )


def _count_dead_letters_per_window(
    dead_letters_df: DataFrame, windows: Windows
) -> DataFrame:
    """Compute ``letter_count`` per device and window, deduplicating redelivered dead letters."""
    events_df = (
        decode_valid_events(dead_letters_df)
        .select("letter_id", *schemas.EVENT_COLUMNS)
        .distinct()
    )
    return (
        as_samples(events_df, windows)
        .groupBy("device_id", "first_window", "last_window")
        .count()
        .select("*", explode_windows())
        .groupBy("device_id", window_bounds(windows)[1])
        .agg(F.sum("count").alias("letter_count"))
    )
