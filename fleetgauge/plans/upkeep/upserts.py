"""Batch processing of the write log: compaction, upserts and change data capture."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.rows import coalesce_structs, encode_sort_key
from fleetgauge.operators.scans import last_before, with_running_aggregates, sum_before
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.operators.writes import net_writes, full_outer_join_as_structs
from fleetgauge.schemas import (
    METRIC_COLUMNS,
    METRIC_VALUE_COLUMNS,
    METRIC_KEY,
    WRITE_ORDER,
)
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import ServingTables
from fleetgauge.sources.tables import BatchLog
from fleetgauge.sources.workspace import (
    generate_unique_path,
    run_concurrently,
    write_table,
)

CHANGE_FEED_SCHEMA = (
    "write_id bigint, written_at timestamp, device_id string, window_end timestamp, "
    "change_type string, old_p95 double, new_p95 double"
)


def last_writes(writes: DataFrame) -> DataFrame:
    """Return each key's latest write, including null fields, and its count of distinct writes."""
    latest_values = [
        F.max_by(name, "position").alias(name)
        for name in (*WRITE_ORDER, *METRIC_VALUE_COLUMNS)
    ]
    return (
        writes.distinct()
        .withColumn("position", encode_sort_key(*WRITE_ORDER))
        .groupBy(*METRIC_KEY)
        .agg(*latest_values, F.count("*").alias("write_count"))
        .select(*METRIC_COLUMNS, "write_id", "written_at", "write_count")
    )


def label_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return keys an upsert would change, with a ``change_type`` of ``inserted`` or ``updated``."""
    key_columns = list(METRIC_KEY)
    before = F.col("before")
    matched_df = stored.join(
        broadcast_if_small(changes.select(key_columns)), key_columns, "left_semi"
    )
    change_type = F.when(before.isNull(), "inserted").otherwise("updated")
    return (
        full_outer_join_as_structs(before=matched_df, written=changes)
        .filter(
            ~before.eqNullSafe(
                coalesce_structs(F.col("written"), before, METRIC_VALUE_COLUMNS)
            )
        )
        .select(*key_columns, change_type.alias("change_type"))
    )


def build_change_feed(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the writes that insert a key or change its percentile, with old and new values."""
    p95 = F.col("percentile95")
    # A stored row has a null write time, so it sorts before all writes for its key.
    matched_df = stored.join(
        writes.select(*METRIC_KEY).distinct(), list(METRIC_KEY), "left_semi"
    )
    history_df = write_table(
        writes.distinct().unionByName(matched_df, allowMissingColumns=True)
    )
    running_aggregates = {
        "old_p95": last_before(p95),
        "earlier_rows": sum_before(F.lit(1)),
    }
    is_insert = F.col("earlier_rows") == 0
    is_update = p95.isNotNull() & ~p95.eqNullSafe(F.col("old_p95"))
    return (
        with_running_aggregates(history_df, METRIC_KEY, WRITE_ORDER, running_aggregates)
        .filter(F.col("write_id").isNotNull() & (is_insert | is_update))
        .select(
            "write_id",
            "written_at",
            *METRIC_KEY,
            F.when(is_insert, "insert").otherwise("update").alias("change_type"),
            "old_p95",
            p95.alias("new_p95"),
        )
    )


def upsert_last_write_wins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the write log to the latest row per device and window, and write the result."""
    return write_table(last_writes(Dataset(spark, data_dir).writes()), output)


def upsert_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log to a working copy of the by-device table, and return that copy."""
    dataset = Dataset(spark, data_dir)
    table = ServingTables.at(spark).by_device
    changes = write_table(net_writes(dataset.writes()))
    _, change_types = run_concurrently(
        spark,
        lambda: table.replace(dataset.by_device()),
        lambda: broadcast_if_small(label_changes(dataset.by_device(), changes)),
    )
    table.upsert(changes)
    labeled_df = (
        table.read()
        .join(change_types, list(METRIC_KEY), "left")
        .fillna({"change_type": "unchanged"})
    )
    return labeled_df.select(*METRIC_COLUMNS, "change_type")


def metrics_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the write log's changes to the by-window table to a feed for downstream stores.

    Changes already in the feed are skipped, so the job can be rerun as the log grows.
    """
    dataset = Dataset(spark, data_dir)
    feed = BatchLog(
        spark, output or generate_unique_path(spark, "feed"), CHANGE_FEED_SCHEMA
    )
    changes = build_change_feed(dataset.by_window(), dataset.writes())
    feed.append(changes.join(feed.read(), "write_id", "left_anti"), uuid.uuid4().hex)
    return feed.read()
