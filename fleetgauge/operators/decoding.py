"""Decode JSON payloads into typed events. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import wire
from fleetgauge.functions.rows import with_pushdown_barrier
from fleetgauge.functions.validity import event_validation_error


def decode(messages: DataFrame) -> DataFrame:
    """Add the event columns and a rejection ``reason``, which is null for valid messages.

    Only invalid messages keep their ``payload``, which makes the result cheap to cache.
    """
    payload = F.col("payload")
    parsed = F.col("_parsed")
    fields = with_pushdown_barrier(
        _is_object=wire.is_json_object(parsed),
        **wire.extract_event_fields(payload, parsed),
    )
    reason = F.when(
        F.col("_is_object"), event_validation_error("bad_timestamp")
    ).otherwise("malformed")
    return (
        messages.select("*", with_pushdown_barrier(_parsed=wire.parse_event(payload)))
        .select("*", fields)
        .withColumn("reason", reason)
        .withColumn("payload", F.when(F.col("reason").isNotNull(), payload))
        .drop("_parsed", "_is_object")
    )


def select_accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`decode`."""
    return decoded_df.filter(F.col("reason").isNull()).drop("reason", "payload")


def select_rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid rows from :func:`decode` in the quarantine schema."""
    return decoded_df.filter(F.col("reason").isNotNull()).select(
        "message_id", "topic_partition", "received_at", "reason", "payload"
    )


def decode_valid_events(messages: DataFrame) -> DataFrame:
    """Decode the ``payload`` column and drop rows without a valid event."""
    return select_accepted(decode(messages))
