"""Audit the input topic's payload schema, key routing and partition load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions import wire
from fleetgauge.functions.rows import with_pushdown_barrier
from fleetgauge.functions.times import HOUR_MS, MINUTE_MS, truncate_to_period
from fleetgauge.operators.decoding import decode_valid_events
from fleetgauge.sources.dataset import Dataset


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times per top-level JSON field and type.

    Payloads that are not a single JSON object are grouped under an empty name and the type
    ``malformed``.
    """
    parsed = F.col("parsed")
    malformed = F.create_map(F.lit(""), F.lit("malformed"))
    field_types = F.when(
        wire.is_json_object(parsed), wire.get_field_types(parsed)
    ).otherwise(malformed)
    return (
        messages.select(
            "received_at",
            with_pushdown_barrier(parsed=wire.parse_json_fields(F.col("payload"))),
        )
        .select("received_at", F.explode(field_types).alias("member_name", "json_type"))
        .groupBy("member_name", "json_type")
        .agg(
            F.count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def count_misrouted_messages(messages: DataFrame) -> DataFrame:
    """Count each device's messages with a missing or wrong key, or outside its usual partition."""
    key = F.col("message_key")
    message_count = F.col("size")
    return (
        decode_valid_events(messages)
        .groupBy("device_id", "topic_partition")
        .agg(
            F.count("*").alias("size"),
            F.count_if(key.isNull()).alias("missing"),
            F.count_if(key != F.col("device_id")).alias("foreign"),
        )
        .groupBy("device_id")
        .agg(
            F.sum(message_count).alias("message_count"),
            F.sum("missing").alias("missing_key_count"),
            F.sum("foreign").alias("foreign_key_count"),
            F.count("*").cast("int").alias("partition_count"),
            F.min_by(
                "topic_partition", F.struct(-message_count, "topic_partition")
            ).alias("home_partition"),
            (F.sum(message_count) - F.max(message_count)).alias("stray_count"),
        )
    )


def compute_hourly_partition_traffic(messages: DataFrame) -> DataFrame:
    """Compute volume, peak messages per minute and most frequent key per partition and hour."""
    group_keys = ["topic_partition", "received_hour"]
    messages = messages.withColumn(
        "received_hour", truncate_to_period("received_at", HOUR_MS)
    )
    hourly_total = F.sum("message_count").over(Window.partitionBy("received_hour"))
    traffic = (
        messages.groupBy(*group_keys, truncate_to_period("received_at", MINUTE_MS))
        .agg(
            F.count("*").alias("count"),
            F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("bytes"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("message_count"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("count").alias("peak_per_minute"),
        )
        .withColumn("hour_share", F.col("message_count") / hourly_total)
    )
    top_keys = (
        messages.filter(F.col("message_key").isNotNull())
        .groupBy(*group_keys, "message_key")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.min_by("message_key", F.struct(-F.col("count"), "message_key")).alias(
                "top_key"
            ),
            F.max("count").alias("top_key_count"),
        )
    )
    return traffic.join(top_keys, group_keys, "left").fillna({"top_key_count": 0})


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types that devices send, since the topic has no schema enforcement."""
    return profile_payload_fields(Dataset(spark, data_dir).messages())


def key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether the topic is partitioned by device."""
    return count_misrouted_messages(Dataset(spark, data_dir).messages())


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly load per topic partition, to help decide whether to add partitions."""
    return compute_hourly_partition_traffic(Dataset(spark, data_dir).messages())
