"""Ingestion streams that archive the topic, copy raw messages and deduplicate producer retries."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import schemas
from fleetgauge.functions.times import utc_date
from fleetgauge.functions.validity import is_valid_event
from fleetgauge.operators.decoding import select_accepted, decode, select_rejected
from fleetgauge.operators.scans import max_before, with_running_aggregates
from fleetgauge.schemas import EVENT_COLUMNS, READING_ORDER
from fleetgauge.settings import to_millis
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.tables import BatchLog
from fleetgauge.sources.workspace import cached, generate_unique_path, run_concurrently
from fleetgauge.streaming.consumer import MicroBatch, Consumer
from fleetgauge.streaming.replay import replay

DEDUP_WINDOW = timedelta(minutes=10)
EXAMPLE_FIRST_START = datetime(2025, 3, 10, 23, tzinfo=UTC)

DEDUPED_READINGS_SCHEMA = "reading_id bigint, received_at timestamp, device_id string, event_ms bigint, cpu_usage double"
_DEDUP_STATE_SCHEMA = (
    "device_id string, event_ms bigint, cpu_usage double, received_at timestamp"
)


def archive_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the typed readings table, partitioned by event date. Reading IDs are message IDs."""
    return BatchLog(
        spark,
        path,
        f"{schemas.READINGS_SCHEMA}, event_date date",
        folders=["event_date"],
    )


def extract_valid_readings(decoded: DataFrame) -> DataFrame:
    """Select the valid decoded messages and add the archive's ID and partition columns."""
    return select_accepted(decoded).withColumns(
        {"reading_id": F.col("message_id"), "event_date": utc_date(F.col("event_ms"))}
    )


def start_archive(
    consumer: Consumer, archive: BatchLog, quarantine: BatchLog
) -> StreamingQuery:
    """Write each message exactly once: decoded to the archive if valid, else raw to quarantine."""

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        with cached(messages) as decoded:
            run_concurrently(
                batch.spark,
                lambda: archive.append(extract_valid_readings(decoded), batch.label),
                lambda: quarantine.append(select_rejected(decoded), batch.label),
            )

    return consumer.run(
        process_batch, lambda stream: decode(stream).drop("message_key")
    )


def start_tap(consumer: Consumer, output: BatchLog) -> StreamingQuery:
    """Copy every message from the consumer's starting position onward, without validation."""
    return consumer.run(lambda messages, batch: output.append(messages, batch.label))


def deduplicate_retries(
    readings: DataFrame, memory: timedelta = DEDUP_WINDOW
) -> DataFrame:
    """Drop readings that duplicate an event received at most ``memory`` earlier.

    The interval is measured from the previous occurrence, even if that one was also dropped.
    """
    received_us = F.unix_micros("received_at")
    # Event time comes first because it resolves almost every sort comparison.
    dedup_keys = ["event_ms", "cpu_usage", "device_id"]
    with_previous = with_running_aggregates(
        readings, dedup_keys, READING_ORDER, {"previous_us": max_before(received_us)}
    )
    is_retry = received_us - F.col("previous_us") <= 1000 * to_millis(memory)
    return with_previous.filter(~is_retry.eqNullSafe(True)).drop("previous_us")


def start_dedupe(
    consumer: Consumer, output: BatchLog, memory: timedelta = DEDUP_WINDOW
) -> StreamingQuery:
    """Apply :func:`deduplicate_retries` to a readings stream and append the result.

    Events are retained in state for the duration given by ``memory``.
    """

    def process_batch(readings: DataFrame, batch: MicroBatch) -> None:
        # Events loaded from state have a null ID: they suppress retries but are not written again.
        history = readings.unionByName(
            batch.rows("recent", _DEDUP_STATE_SCHEMA), allowMissingColumns=True
        )

        def write_output() -> None:
            deduped = deduplicate_retries(history, memory).filter(
                F.col("reading_id").isNotNull()
            )
            output.append(deduped, batch.label)

        def save_state() -> None:
            received_ms = F.unix_millis("received_at")
            cutoff_ms = history.agg(F.max(received_ms)).scalar() - to_millis(memory)
            grouped_events = history.filter(received_ms >= cutoff_ms).groupBy(
                *EVENT_COLUMNS
            )
            recent_events = grouped_events.agg(
                F.max("received_at").alias("received_at")
            )
            batch.keep_rows("recent", _DEDUP_STATE_SCHEMA, recent_events)

        run_concurrently(batch.spark, write_output, save_state)

    return consumer.run(process_batch, lambda stream: stream.filter(is_valid_event()))


def stream_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages into an archive and summarize it by device and day."""
    root = generate_unique_path(spark, "archive")
    archive = archive_table(spark, f"{root}/readings")
    quarantine = BatchLog(spark, f"{root}/quarantine", schemas.QUARANTINE_SCHEMA)
    job = partial(start_archive, archive=archive, quarantine=quarantine)
    replay(Dataset(spark, data_dir).messages(), "received_at", job)
    by_device_day = archive.read().groupBy("device_id", "event_date")
    return by_device_day.agg(
        F.count("*").alias("reading_count"),
        F.min("event_ms").alias("first_event_ms"),
        F.max("event_ms").alias("last_event_ms"),
        F.max("cpu_usage").alias("max_usage"),
    )


def stream_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = EXAMPLE_FIRST_START,
    start_at: str = "latest",
    consumer_name: str = "tap",
) -> DataFrame:
    """Replay messages to a consumer that joins mid-stream and count its reads per partition."""
    output = BatchLog(
        spark, generate_unique_path(spark, "consumed"), schemas.MESSAGES_SCHEMA
    )
    job = partial(start_tap, output=output)
    messages = Dataset(spark, data_dir).messages()
    replay(
        messages,
        "received_at",
        job,
        consumer_name,
        start_at,
        backlog_before=first_start,
    )
    by_partition = output.read().groupBy("topic_partition")
    return by_partition.agg(
        F.count("*").alias("consumed_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return its valid readings with producer retries removed."""
    output = BatchLog(
        spark, generate_unique_path(spark, "deduplicated"), DEDUPED_READINGS_SCHEMA
    )
    job = partial(start_dedupe, output=output)
    replay(Dataset(spark, data_dir).readings(), "received_at", job)
    return output.read()
