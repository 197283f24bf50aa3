"""Measure consumer group lag, in messages and in time.

``arrivals`` has the ``topic_partition`` and ``received_at`` of every message. A message's offset is
its zero-based position in the partition's arrival order. A commit holds the offset of the first
message that the group has not processed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE_MS
from fleetgauge.operators.scans import with_row_number
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.settings import to_millis
from fleetgauge.sources.tables import Folders, KeyedTable
from fleetgauge.sources.workspace import write_table

ALERT_AFTER = timedelta(minutes=5)

COMMITS_SCHEMA = "consumer_group string, topic_partition int, committed_at timestamp, committed_offset bigint"
_CHECKS_SCHEMA = (
    "checked_at timestamp, topic_partition int, end_offset bigint, committed_offset bigint, "
    "lag_messages bigint, lag_ms bigint, alert boolean"
)
_PARTITION_SECOND_KEYS = ["topic_partition", "second"]


def lag_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of lag alerts, keyed by check time and topic partition."""
    partition_spec = Folders.by_date("checked_date", "checked_at")
    return KeyedTable(
        spark, path, _CHECKS_SCHEMA, ("checked_at", "topic_partition"), partition_spec
    )


def monitor_consumer_lag(
    arrivals: DataFrame,
    commits: DataFrame,
    consumer_group: str,
    alerts: KeyedTable,
    alert_after: timedelta = ALERT_AFTER,
) -> DataFrame:
    """Check each partition's lag at the end of every minute with traffic, from the first commit on.

    A check raises an alert if the oldest uncommitted message is older than ``alert_after``.
    Upserts those checks into ``alerts`` and returns all checks.
    """
    arrivals = arrivals.select("topic_partition", "received_at")
    arrivals = arrivals.withColumn("second", _ceil_to_period("received_at", 1000))
    offset_ranges = write_table(_offsets_by_second(arrivals))
    checks = _offsets_at_checks(
        offset_ranges, commits.filter(F.col("consumer_group") == consumer_group)
    )
    lag_us = F.unix_micros("checked_at") - F.unix_micros("received_at")
    lags = write_table(
        _with_oldest_uncommitted(checks, offset_ranges, arrivals)
        .select(
            "checked_at",
            "topic_partition",
            "end_offset",
            "committed_offset",
            F.expr("greatest(end_offset - committed_offset, 0) AS lag_messages"),
            F.greatest(F.call_function("div", lag_us, F.lit(1000)), F.lit(0)).alias(
                "lag_ms"
            ),
        )
        .withColumn("alert", F.col("lag_ms") > to_millis(alert_after))
    )
    alerts.upsert(lags.filter("alert"))
    return lags


def _offsets_by_second(arrivals: DataFrame) -> DataFrame:
    """Compute the offset range that each partition received in each second."""
    running_window = Window.partitionBy("topic_partition").orderBy("second")
    return (
        arrivals.groupBy(*_PARTITION_SECOND_KEYS)
        .agg(
            F.count("*").alias("count"),
            F.array(F.min("received_at"), F.max("received_at")).alias("extremes"),
        )
        .withColumn("end_offset", F.sum("count").over(running_window))
        .withColumn("first_offset", F.col("end_offset") - F.col("count"))
    )


def _offsets_at_checks(offset_ranges: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the ``end_offset`` and ``committed_offset`` of every partition at every check."""
    next_microsecond = F.timestamp_add("MICROSECOND", F.lit(1), "received_at")
    checks = (
        offset_ranges.select(F.explode("extremes").alias("received_at"))
        .select(_ceil_to_period(next_microsecond, MINUTE_MS).alias("checked_at"))
        .distinct()
        .filter(F.col("checked_at") >= commits.agg(F.min("committed_at")).scalar())
        .withColumn(
            "partitions", offset_ranges.agg(F.collect_set("topic_partition")).scalar()
        )
        .selectExpr(
            "checked_at", "explode(partitions) AS topic_partition", "true AS is_check"
        )
    )
    end_offsets = offset_ranges.selectExpr(
        "second AS checked_at", "topic_partition", "end_offset"
    )
    last_commits = commits.groupBy(
        _ceil_to_period("committed_at", MINUTE_MS).alias("checked_at"),
        "topic_partition",
    ).agg(F.max_by("committed_offset", "committed_at").alias("committed_offset"))

    running_window = Window.partitionBy("topic_partition").orderBy("checked_at")
    offset_columns = ["end_offset", "committed_offset"]
    return (
        checks.unionByName(end_offsets, allowMissingColumns=True)
        .unionByName(last_commits, allowMissingColumns=True)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in offset_columns
            }
        )
        .filter("is_check")
        .fillna(0, offset_columns)
    )


def _with_oldest_uncommitted(
    checks: DataFrame, offset_ranges: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Add the ``received_at`` of the message at the committed offset.

    Only the arrivals in the same second as that message are sorted.
    """
    start_offsets = offset_ranges.selectExpr(
        "topic_partition",
        "first_offset committed_offset",
        "struct(first_offset, second) start",
    )
    offset_window = Window.partitionBy("topic_partition").orderBy("committed_offset")
    commit_positions = write_table(
        checks.unionByName(start_offsets, allowMissingColumns=True)
        .withColumn("start", F.max("start").over(offset_window))
        .filter("is_check")
        .selectExpr(
            "*", "start.second", "committed_offset - start.first_offset + 1 AS place"
        )
    )
    candidates = arrivals.join(
        broadcast_if_small(commit_positions.select(_PARTITION_SECOND_KEYS)),
        _PARTITION_SECOND_KEYS,
        "left_semi",
    )
    numbered = with_row_number(
        write_table(candidates), _PARTITION_SECOND_KEYS, ["received_at"], "place"
    )
    return commit_positions.join(numbered, [*_PARTITION_SECOND_KEYS, "place"], "left")


def _ceil_to_period(timestamp: str | Column, period_ms: int) -> Column:
    epoch_us = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_us + F.pmod(-epoch_us, F.lit(1000 * period_ms)))
