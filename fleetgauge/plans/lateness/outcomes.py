"""Replay the archive in arrival order to evaluate a lateness policy.

The streaming job classifies events with the same event clock, so these results match exactly what
it would have counted, revised and dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import nearest_rank
from fleetgauge.functions.times import HOUR_MS, MINUTE_MS, truncate_to_period
from fleetgauge.functions.windows import window_bounds
from fleetgauge.functions.wire import encode_event
from fleetgauge.operators.event_clock import (
    first_open_window,
    classify_lateness,
    explode_revised_windows,
    compute_event_clock,
    with_exact_clock,
)
from fleetgauge.operators.sliding import as_samples, sliding_exact
from fleetgauge.operators.sweep import Measure
from fleetgauge.schemas import EVENT_COLUMNS, READING_ORDER
from fleetgauge.settings import JobSettings
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.workspace import generate_unique_path, run_concurrently

SWEEP_MINUTES = (0, 1, 2, 5, 10, 15, 30, 60)


def classify_reading_outcomes(
    readings: DataFrame, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return each reading's event clock and its on-time, revised and expired window counts."""
    with_clock = with_exact_clock(
        readings.select(*READING_ORDER, *EVENT_COLUMNS), READING_ORDER
    )
    return classify_lateness(with_clock, settings).select(
        "reading_id",
        *EVENT_COLUMNS,
        F.col("clock_ms").alias("max_seen_ms"),
        (F.col("last_window") + 1 - F.col("first_on_time"))
        .cast("int")
        .alias("on_time_windows"),
        (F.col("first_on_time") - F.col("first_live"))
        .cast("int")
        .alias("revised_windows"),
        (F.col("first_live") - F.col("first_window"))
        .cast("int")
        .alias("expired_windows"),
        "too_late",
    )


def compute_served_percentiles(
    readings: DataFrame, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Compute the exact final percentile of every window that is due by the end of the replay."""
    samples, final_ms = _replay_with_lateness(readings, settings)
    windows = settings.windows
    window_stats = sliding_exact(
        samples,
        "device_id",
        windows,
        _measure("sample_count", "percentile95", "first_live", settings),
        Measure("on_time_count", since="first_on_time"),
    )
    return window_stats.filter(
        F.col("window") < settings.first_pending(final_ms)
    ).select(
        "device_id",
        *window_bounds(windows),
        "sample_count",
        (F.col("sample_count") - F.col("on_time_count")).alias("late_count"),
        "percentile95",
    )


def revised_windows(
    readings: DataFrame, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return the windows revised by late readings, with their first and final percentiles."""
    samples, _ = _replay_with_lateness(readings, settings)
    window_stats = sliding_exact(
        samples,
        "device_id",
        settings.windows,
        _measure("final_count", "final_p95", "first_live", settings),
        _measure("on_time_count", "on_time_p95", "first_on_time", settings),
    )
    first_late = (
        explode_revised_windows(samples)
        .groupBy("device_id", "window")
        .agg(F.min_by("value", F.struct(*READING_ORDER)).alias("first_late_value"))
    )
    late_count = F.col("final_count") - F.col("on_time_count")
    revised = window_stats.filter(late_count > 0).join(
        first_late, ["device_id", "window"]
    )
    return revised.select(
        "device_id",
        window_bounds(settings.windows)[1],
        (late_count + F.least("on_time_count", F.lit(1))).alias("firing_count"),
        F.coalesce("on_time_p95", "first_late_value").alias("first_p95"),
        "final_count",
        "final_p95",
    )


def find_windows_with_dropped_readings(
    readings: DataFrame, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Compare served and complete results for windows that expired before all readings arrived."""
    samples, _ = _replay_with_lateness(readings, settings)
    window_stats = sliding_exact(
        samples,
        "device_id",
        settings.windows,
        _measure("served_count", "served_p95", "first_live", settings),
        _measure("full_count", "full_p95", "first_window", settings),
    )
    return window_stats.filter(F.col("served_count") < F.col("full_count")).select(
        "device_id",
        window_bounds(settings.windows)[1],
        "served_count",
        "full_count",
        "served_p95",
        "full_p95",
        (~F.col("served_p95").eqNullSafe(F.col("full_p95"))).alias("changed"),
    )


def compare_lateness_policies(
    readings: DataFrame,
    allowed_minutes: Sequence[int] = SWEEP_MINUTES,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Count revisions and drops for each allowed lateness value in a single pass."""
    windows = settings.windows
    due_after_ms = settings.lateness.due_after_ms
    event_clock = compute_event_clock(
        readings, READING_ORDER, gcd(settings.tick_ms, MINUTE_MS)
    )
    # Readings with the same event clock and window range have the same outcome under every policy.
    grouped = as_samples(event_clock.events, windows).groupBy(
        "clock_ms", "first_window", "last_window"
    )
    placeholder_row = readings.sparkSession.range(1).selectExpr("0L AS count")
    policy = F.explode(F.lit(sorted(set(allowed_minutes)))).alias("lateness_minutes")

    first_window = F.col("first_window")
    end_exclusive = F.col("last_window") + 1
    first_on_time = first_open_window(due_after_ms, windows)
    allowed_ms = F.col("lateness_minutes").cast("long") * MINUTE_MS
    first_live = first_open_window(allowed_ms + due_after_ms, windows)

    def weighted_sum(per_reading: Column) -> Column:
        return F.coalesce(F.sum(per_reading.cast("long") * F.col("count")), F.lit(0))

    return (
        grouped.count()
        .unionByName(placeholder_row, allowMissingColumns=True)
        .select("*", policy)
        .groupBy("lateness_minutes")
        .agg(
            weighted_sum(end_exclusive - first_on_time).alias("on_time_pairs"),
            weighted_sum(first_on_time - first_live).alias("revised_pairs"),
            weighted_sum(first_live - first_window).alias("dropped_pairs"),
            weighted_sum(first_live > first_window).alias("affected_readings"),
            weighted_sum(first_live == end_exclusive).alias("too_late_readings"),
        )
    )


def count_clock_skew_drops(
    readings: DataFrame, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Count the drops caused solely by future-dated readings, per arrival hour.

    One device with a fast clock advances the event clock for the whole fleet. A dropped (reading,
    window) pair is *avoidable* if an event clock capped at arrival time would have accepted it.
    """
    windows = settings.windows
    received_ms = F.unix_millis("received_at")
    capped = readings.withColumns(
        {"claimed_ms": F.col("event_ms"), "event_ms": F.least("event_ms", received_ms)}
    )
    with_clock = compute_event_clock(
        capped, READING_ORDER, settings.tick_ms
    ).events.drop("event_ms")
    with_clock = with_clock.withColumnsRenamed(
        {"claimed_ms": "event_ms", "clock_ms": "honest_ms"}
    )
    samples, _ = _replay_with_lateness(with_clock, settings)
    skew_ms = F.col("clock_ms") - F.col("honest_ms")
    capped_first_live = first_open_window(
        skew_ms + settings.lateness.expired_after_ms, windows
    )
    return samples.groupBy(
        truncate_to_period("received_at", HOUR_MS).alias("received_hour")
    ).agg(
        F.count("*").alias("reading_count"),
        F.count_if(F.col("event_ms") > received_ms).alias("ahead_count"),
        F.sum(F.col("first_live") - F.col("first_window")).alias("dropped_pairs"),
        F.sum(F.col("first_live") - capped_first_live).alias("avoidable_pairs"),
    )


def classify_reading_lateness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify archived readings by lateness and write the too-late ones as JSON dead letters."""
    readings = Dataset(spark, data_dir).valid_readings()

    def write_dead_letters() -> None:
        too_late = _replay_with_lateness(readings, JobSettings())[0].filter("too_late")
        too_late.select(encode_event()).write.text(
            output or generate_unique_path(spark, "dead-letters")
        )

    _, outcomes = run_concurrently(
        spark, write_dead_letters, lambda: classify_reading_outcomes(readings)
    )
    return outcomes.drop("cpu_usage")


def sliding_p95_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final percentiles the streaming job would have served for the archive."""
    return compute_served_percentiles(Dataset(spark, data_dir).valid_readings())


def window_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the archive's late readings re-emit a window and how its p95 changes."""
    return revised_windows(Dataset(spark, data_dir).valid_readings())


def lateness_loss_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-window data loss that the lateness cutoff causes in the archive."""
    return find_windows_with_dropped_readings(Dataset(spark, data_dir).valid_readings())


def lateness_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's trade-off between revisions and drops, for tuning allowed lateness."""
    return compare_lateness_policies(Dataset(spark, data_dir).valid_readings())


def fast_clock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many drops in the archive are caused by devices whose clocks run ahead."""
    return count_clock_skew_drops(Dataset(spark, data_dir).valid_readings())


def _replay_with_lateness(
    readings: DataFrame, settings: JobSettings
) -> tuple[DataFrame, int]:
    event_clock = compute_event_clock(readings, READING_ORDER, settings.tick_ms)
    return classify_lateness(event_clock.events, settings), event_clock.final_ms


def _measure(
    count_col: str, percentile_col: str, since_col: str, settings: JobSettings
) -> Measure:
    return Measure(
        count_col, {percentile_col: nearest_rank(settings.fraction)}, since_col
    )
