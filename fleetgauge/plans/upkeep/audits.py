"""Data quality checks on stored results: accuracy, completeness and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_div, nearest_rank
from fleetgauge.functions.times import MINUTE_MS
from fleetgauge.functions.windows import first_ending_after
from fleetgauge.operators.selection import order_statistics
from fleetgauge.operators.series import end_minute, device_time_window_spec
from fleetgauge.operators.sliding import as_samples, sliding_value_ranks
from fleetgauge.plans.lateness.progress import DELAY_RANKS
from fleetgauge.schemas import METRIC_KEY
from fleetgauge.settings import JobSettings, Lateness, Windows
from fleetgauge.sources.dataset import Dataset

RANK_TOLERANCE = 0.01


def audit_stored_percentiles(
    stored: DataFrame, readings: DataFrame, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Check that each stored percentile's rank among its window's readings is within tolerance."""
    windows = settings.windows
    stored_p95 = F.col("percentile95")
    sample_count = F.col("sample_count")
    has_value = stored_p95.isNotNull() & ~F.isnan(stored_p95)
    stored = stored.withColumns(
        {
            "window": first_ending_after(F.unix_millis("window_end") - 1, windows),
            "value": F.when(has_value, stored_p95).otherwise(0.0),
        }
    )
    samples = as_samples(_filter_to_stored_range(stored, readings, windows), windows)
    rank_counts = sliding_value_ranks(samples, stored, "device_id", windows)
    min_rank = nearest_rank(max(settings.fraction - RANK_TOLERANCE, 0)).of(sample_count)
    max_rank = nearest_rank(min(settings.fraction + RANK_TOLERANCE, 1)).of(sample_count)
    verdict = (
        F.when(~has_value, "no_value")
        .when(sample_count == 0, "no_readings")
        .when(F.col("up_to") < min_rank, "low")
        .when(F.col("below") >= max_rank, "high")
        .otherwise("ok")
    )
    return (
        stored.join(rank_counts, ["device_id", "window"], "left")
        .fillna(0, ["sample_count", "below"])
        .select(
            *METRIC_KEY,
            "percentile95",
            "sample_count",
            F.when(has_value, F.col("below")).alias("below_count"),
            verdict.alias("verdict"),
        )
    )


def find_coverage_gaps(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Find runs of missing minutes per device and count the readings available to backfill them.

    A gap's reading count is the difference between the running counts at its two boundaries, so
    the cost is independent of the gap's length.
    """
    windows = Windows()
    gaps = stored.select(
        "device_id",
        (F.lag(end_minute()).over(device_time_window_spec()) + 1).alias("first"),
        (end_minute() - 1).alias("last"),
    ).filter(F.col("first") <= F.col("last"))
    boundary_by_sign = F.create_map(
        F.lit(-1),
        F.col("first") - windows.size_ms // MINUTE_MS,
        F.lit(1),
        F.col("last"),
    )
    gap_boundaries = gaps.select(
        "*", F.explode(boundary_by_sign).alias("sign", "minute")
    )
    counts_per_minute = (
        _filter_to_stored_range(stored, readings, windows)
        .groupBy("device_id", floor_div(F.col("event_ms"), MINUTE_MS).alias("minute"))
        .count()
    )
    preceding_minutes = (
        Window.partitionBy("device_id")
        .orderBy("minute")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        gap_boundaries.unionByName(counts_per_minute, allowMissingColumns=True)
        .withColumn(
            "so_far", F.coalesce(F.sum("count").over(preceding_minutes), F.lit(0))
        )
        .filter(F.col("sign").isNotNull())
        .groupBy("device_id", "first", "last")
        .agg(F.sum(F.col("sign") * F.col("so_far")).alias("reading_count"))
        .select(
            "device_id",
            F.timestamp_millis(F.col("first") * MINUTE_MS).alias("first_missing_end"),
            F.timestamp_millis(F.col("last") * MINUTE_MS).alias("last_missing_end"),
            (F.col("last") - F.col("first") + 1).alias("missing_windows"),
            "reading_count",
        )
    )


def compute_write_delays(
    stored: DataFrame, lateness: Lateness = Lateness()
) -> DataFrame:
    """Compute per-window statistics for the delay between window end and each row's last write."""
    delay = F.col("delay_ms")
    elapsed_ms = floor_div(
        F.unix_micros("last_updated") - F.unix_micros("window_end"), 1000
    )
    return order_statistics(
        stored.withColumn("delay_ms", elapsed_ms),
        ["window_end"],
        "delay_ms",
        DELAY_RANKS,
        F.count("*").alias("device_count"),
        F.count_if(delay.isNull()).alias("unstamped_count"),
        F.min(delay).alias("min_delay_ms"),
        F.max(delay).alias("max_delay_ms"),
        F.count_if(delay > lateness.expired_after_ms).alias("overdue_count"),
    ).select(
        "window_end",
        "device_count",
        "unstamped_count",
        "min_delay_ms",
        *DELAY_RANKS,
        "max_delay_ms",
        "overdue_count",
    )


def stored_p95_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every p95 in the by-device table against the archive."""
    dataset = Dataset(spark, data_dir)
    return audit_stored_percentiles(dataset.by_device(), dataset.valid_readings())


def window_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the by-device table and whether a backfill would close them."""
    dataset = Dataset(spark, data_dir)
    return find_coverage_gaps(dataset.by_device(), dataset.valid_readings())


def result_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report write delays in the by-window table, which reveal job stalls and restarts."""
    return compute_write_delays(Dataset(spark, data_dir).by_window())


def _filter_to_stored_range(
    stored: DataFrame, readings: DataFrame, windows: Windows
) -> DataFrame:
    """Filter readings to the time range of the stored windows, using predicate pushdown."""
    end_ms = F.unix_millis("window_end")
    min_start_ms, max_end_ms = stored.agg(
        F.min(end_ms) - windows.size_ms, F.max(end_ms)
    ).first()
    return readings.filter(
        F.col("event_ms").between(F.lit(min_start_ms), F.lit(max_end_ms))
    )
