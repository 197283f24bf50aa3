"""Top-N devices by load: in the latest window, per window, and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.operators.ranking import TOP_SIZE, newest_window_end, top_n_per_window
from fleetgauge.operators.series import with_run_id
from fleetgauge.schemas import METRIC_COLUMNS
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import DAILY_PARTITIONING
from fleetgauge.sources.tables import KeyedTable
from fleetgauge.sources.workspace import generate_unique_path

_INDEX_SCHEMA = (
    "window_end timestamp, top_rank int, device_id string, percentile95 double"
)


def top_index(spark: SparkSession, path: str | None = None) -> KeyedTable:
    """Return the table of precomputed top-N lists, laid out for single-window reads."""
    path = path or generate_unique_path(spark, "top-index")
    return KeyedTable(
        spark, path, _INDEX_SCHEMA, ("window_end", "top_rank"), DAILY_PARTITIONING
    )


def get_latest_top_n(metrics: DataFrame, n: int = TOP_SIZE) -> DataFrame:
    """Return the top ``n`` devices in the latest window, without padding from older windows."""
    latest_metrics = metrics.filter(F.col("window_end") == newest_window_end(metrics))
    return top_n_per_window(latest_metrics, n).select("top_rank", *METRIC_COLUMNS)


def find_top_n_changes(metrics: DataFrame, n: int = TOP_SIZE) -> DataFrame:
    """Find devices that entered or left the top ``n`` since the previous stored window."""
    # An unpartitioned window is safe: there is one row per minute regardless of fleet size.
    next_window_end = F.lead("window_end").over(Window.orderBy("window_end"))
    window_pairs = (
        metrics.select("window_end").distinct().withColumn("next_end", next_window_end)
    )
    # Each top-N row emits "entered" for its window and "left" for the next. A device with both
    # in the same window stayed in the top N, so the pair is dropped.
    candidate_changes = F.create_map(
        F.lit("entered"), "window_end", F.lit("left"), "next_end"
    )
    return (
        top_n_per_window(metrics, n)
        .join(window_pairs, "window_end")
        .select(
            "device_id",
            "top_rank",
            F.explode(candidate_changes).alias("change_type", "window_end"),
        )
        .filter(F.col("window_end").isNotNull())
        .withColumn(
            "claims", F.count("*").over(Window.partitionBy("window_end", "device_id"))
        )
        .filter(F.col("claims") == 1)
        .select("window_end", "device_id", "change_type", "top_rank")
    )


def compute_time_in_top_n(metrics: DataFrame, n: int = TOP_SIZE) -> DataFrame:
    """Summarize appearances, best rank and longest streak for each device ever in the top ``n``."""
    streaks = (
        with_run_id(top_n_per_window(metrics, n))
        .groupBy("device_id", "run")
        .agg(
            F.count("*").alias("length"),
            F.min("top_rank").alias("best_rank"),
            F.min("window_end").alias("first"),
            F.max("window_end").alias("last"),
        )
    )
    return streaks.groupBy("device_id").agg(
        F.sum("length").alias("listed_windows"),
        F.min("best_rank").alias("best_rank"),
        F.max("length").alias("longest_streak"),
        F.min("first").alias("first_listed"),
        F.max("last").alias("last_listed"),
    )


def top_devices_latest_window(
    spark: SparkSession, data_dir: str, n: int = TOP_SIZE
) -> DataFrame:
    """Return the devices with the highest p95 in the latest stored window."""
    return get_latest_top_n(Dataset(spark, data_dir).window_table().read_newest(), n)


def top_devices_per_window(
    spark: SparkSession, data_dir: str, n: int = TOP_SIZE, output: str | None = None
) -> DataFrame:
    """Write the top-N list of every stored window to an index table, and read it back."""
    index = top_index(spark, output)
    index.replace(top_n_per_window(Dataset(spark, data_dir).by_window(), n))
    return index.read().drop(index.folders.name)


def top_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices entering and leaving the top ten across the stored windows."""
    return find_top_n_changes(Dataset(spark, data_dir).by_window())


def chronic_top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's time in the top ten to distinguish sustained load from brief spikes."""
    return compute_time_in_top_n(Dataset(spark, data_dir).by_window())
