"""Retention for serving tables: limit growth by rolling up old windows into hourly summaries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import HOUR_MS, period_number, truncate_to_period
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import ServingTables
from fleetgauge.sources.tables import Folders, KeyedTable
from fleetgauge.sources.workspace import generate_unique_path

RETENTION_HOURS = 2

_HOUR_KEY = ["device_id", "hour_start"]
# ``covered`` lists the windows in a summary, as millisecond offsets of window_end from hour_start.
_HISTORY_SCHEMA = (
    "device_id string, hour_start timestamp, window_count bigint, value_count bigint, "
    "min_p95 double, mean_p95 double, max_p95 double, covered array<int>"
)


def hourly_history(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores hourly summaries of expired windows."""
    partition_spec = Folders.by_date("window_date", "hour_start")
    return KeyedTable(spark, path, _HISTORY_SCHEMA, _HOUR_KEY, partition_spec)


def summarise_hours(metrics: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge windows into the stored per-device hourly summaries and return those that change.

    A window that a summary already covers is skipped, even if its value has since changed.
    """
    window_struct = F.struct(
        F.pmod(F.unix_millis("window_end"), F.lit(HOUR_MS)).cast("int").alias("end"),
        F.when(is_finite("percentile95"), F.col("percentile95")).alias("value"),
    )
    return (
        metrics.groupBy(
            "device_id", truncate_to_period("window_end", HOUR_MS).alias("hour_start")
        )
        .agg(F.collect_list(window_struct).alias("windows"))
        .join(stored, _HOUR_KEY, "left")
        .fillna({"window_count": 0, "value_count": 0, "mean_p95": 0.0})
        .withColumn("covered", F.coalesce("covered", F.array()))
        .withColumn(
            "added", F.expr("filter(windows, w -> NOT array_contains(covered, w.end))")
        )
        .filter(F.size("added") > 0)
        .withColumn("finite", F.array_compact("added.value"))
        .selectExpr(
            *_HOUR_KEY,
            "window_count + size(added) AS window_count",
            "value_count + size(finite) AS value_count",
            "least(min_p95, array_min(finite)) AS min_p95",
            """try_divide(aggregate(finite, mean_p95 * value_count, (sum, value) -> sum + value),
                          value_count + size(finite)) AS mean_p95""",
            "greatest(max_p95, array_max(finite)) AS max_p95",
            "sort_array(concat(covered, added.end)) AS covered",
        )
    )


def expire(
    table: KeyedTable, history: KeyedTable, keep_hours: int = RETENTION_HOURS
) -> None:
    """Keep the latest hour and ``keep_hours`` before it; roll up and drop everything older.

    Summaries are written first and track which windows they cover. This makes it safe to retry a
    run that failed between the two steps, and windows that a correction adds to an expired hour
    are merged into its summary. Partitions after the cutoff are not rewritten.
    """
    next_version = table.versions().next_name
    latest_hour = (
        table.read_newest().agg(F.max(period_number("window_end", HOUR_MS))).first()[0]
    )
    if latest_hour is None:
        return
    cutoff = datetime.fromtimestamp((latest_hour - keep_hours) * HOUR_MS // 1000, UTC)
    expired_df = table.read_before(cutoff)
    if not expired_df.isEmpty():
        summaries_df = history.read_near(
            expired_df.withColumnRenamed("window_end", "hour_start")
        )
        history.upsert(summarise_hours(expired_df, summaries_df))
        table.drop_before(cutoff, next_version)


def metrics_retention_rollup(
    spark: SparkSession, data_dir: str, keep_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Apply retention to a working copy of the by-device table and return the hourly summaries."""
    table = ServingTables.at(spark).by_device
    table.replace(Dataset(spark, data_dir).by_device())
    history = hourly_history(spark, generate_unique_path(spark, "history"))
    expire(table, history, keep_hours)
    return history.read().drop(history.folders.name, "covered")
