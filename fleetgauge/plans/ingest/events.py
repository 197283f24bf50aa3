"""Convert between messages and typed events, and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR_MS, truncate_to_period
from fleetgauge.functions.validity import event_validation_error
from fleetgauge.functions.wire import encode_event
from fleetgauge.operators.decoding import decode, select_rejected, decode_valid_events
from fleetgauge.schemas import EVENT_COLUMNS
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.workspace import generate_unique_path, write_table

VALIDATION_ERRORS = ("bad_device", "bad_time", "bad_usage")


def select_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that fail validation, with the first error as ``defect``."""
    return readings.withColumn("defect", event_validation_error()).filter(
        F.col("defect").isNotNull()
    )


def hourly_quality(readings: DataFrame) -> DataFrame:
    """Count the valid readings and each type of validation error per hour of arrival."""
    defect = F.col("defect")
    is_out_of_range = ~F.col("cpu_usage").between(0, 100)
    return (
        readings.withColumn("defect", event_validation_error())
        .groupBy(truncate_to_period("received_at", HOUR_MS).alias("received_hour"))
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(defect == name).alias(name) for name in VALIDATION_ERRORS],
            F.count_if(defect.isNull()).alias("valid_count"),
            F.count_if(defect.isNull() & is_out_of_range).alias("out_of_range"),
        )
    )


def deduplicate_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return one row per dead-lettered event, with its delivery count and first delivery."""
    return (
        decode_valid_events(dead_letters)
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.count("*").alias("delivery_count"),
            F.min_by("letter_id", F.struct("received_at", "letter_id")).alias(
                "first_letter_id"
            ),
            F.min("received_at").alias("first_received_at"),
        )
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every valid message into a typed event with its event time."""
    return decode_valid_events(Dataset(spark, data_dir).messages()).select(
        "message_id",
        "device_id",
        "event_ms",
        F.timestamp_millis("event_ms").alias("event_time"),
        "cpu_usage",
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid messages to a table, each with its rejection reason and raw payload."""
    return write_table(
        select_rejected(decode(Dataset(spark, data_dir).messages())), output
    )


def encode_readings_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid archived readings as wire-format JSON lines, and return the keyed messages."""
    readings = Dataset(spark, data_dir).valid_readings()
    messages = readings.select(
        "reading_id",
        F.col("device_id").alias("message_key"),
        encode_event().alias("payload"),
    )
    messages.select("payload").write.text(
        output or generate_unique_path(spark, "payloads")
    )
    return messages


def reading_quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid archived readings to a quarantine table and return hourly quality metrics."""
    readings = Dataset(spark, data_dir).readings()
    write_table(select_invalid_readings(readings), output)
    return hourly_quality(readings)


def dedupe_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the dead letters by event and write them to a table."""
    return write_table(
        deduplicate_dead_letters(Dataset(spark, data_dir).dead_letters()), output
    )
