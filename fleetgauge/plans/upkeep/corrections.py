"""Batch jobs that recompute stored results: full backfill and late-event reconciliation."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.functions.numbers import floor_div, nearest_rank
from fleetgauge.functions.times import utc_date
from fleetgauge.functions.validity import is_valid_event
from fleetgauge.functions.windows import window_bounds
from fleetgauge.operators.decoding import decode_valid_events
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.operators.sliding import as_samples, sliding_estimates, sliding_exact
from fleetgauge.operators.sweep import Measure
from fleetgauge.plans.ingest.events import select_invalid_readings
from fleetgauge.schemas import EVENT_COLUMNS, METRIC_KEY
from fleetgauge.settings import JobSettings
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import ServingTables
from fleetgauge.sources.tables import Folders, KeyedTable
from fleetgauge.sources.workspace import (
    generate_unique_path,
    run_concurrently,
    staged,
    write_table,
)

# Above this many time ranges the filter costs more than it saves, so the full archive is scanned.
_MAX_SPANS = 64


def reading_quarantine_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table under ``root`` where backfills quarantine deduplicated invalid readings."""
    path = f"{root}/quarantined_readings.parquet"
    schema = f"{schemas.READINGS_SCHEMA}, defect string"
    partition_spec = Folders.by_date("received_date", "received_at")
    return KeyedTable(spark, path, schema, schemas.READING_ORDER, partition_spec)


def backfill(
    readings: DataFrame,
    tables: ServingTables,
    quarantine: KeyedTable,
    settings: JobSettings = JobSettings(),
) -> None:
    """Recompute every window that contains a valid reading, regardless of lateness. Idempotent."""
    windows = settings.windows

    def recompute_metrics() -> None:
        samples = as_samples(readings.filter(is_valid_event()), windows)
        measure = Measure(
            "sample_count", {"percentile95": nearest_rank(settings.fraction)}
        )
        estimates = sliding_estimates(samples, "device_id", windows, measure)
        tables.publish(estimates.select("*", *window_bounds(windows)))

    def quarantine_invalid_readings() -> None:
        quarantine.upsert(select_invalid_readings(readings))

    tables.create_if_absent()
    run_concurrently(
        readings.sparkSession, recompute_metrics, quarantine_invalid_readings
    )


def reconcile(
    dead_letters: DataFrame,
    readings: DataFrame,
    tables: ServingTables,
    settings: JobSettings = JobSettings(),
    report_path: str | None = None,
) -> DataFrame:
    """Recompute only the windows containing a dead-letter event, and upsert those that changed.

    Writes and returns a report comparing these windows with the by-device table, including the
    previous value as ``stored_p95`` and a ``change_type`` of ``insert``, ``update`` or ``keep``.
    Each table's missing or outdated values and counts are upserted independently, so a rerun
    completes a failed run and is otherwise a no-op.
    """
    with (
        staged(
            decode_valid_events(dead_letters).select(*EVENT_COLUMNS).distinct()
        ) as late_events,
        staged(
            _filter_readings_near_late_events(
                late_events, readings, settings.windows.size_ms
            )
        ) as nearby_readings,
        staged(
            _recompute_affected_windows(late_events, nearby_readings, settings)
        ) as recomputed,
    ):
        by_device = tables.by_device
        by_window = tables.by_window

        def upsert_changes(table: KeyedTable, diff: DataFrame) -> DataFrame:
            table.upsert(
                diff.filter("change_type != 'keep' OR stored_count != sample_count")
            )
            return diff

        changes, _ = run_concurrently(
            readings.sparkSession,
            lambda: upsert_changes(
                by_device,
                write_table(_diff_against_stored(by_device, recomputed), report_path),
            ),
            lambda: upsert_changes(
                by_window, _diff_against_stored(by_window, recomputed)
            ),
        )
    return changes.drop("last_updated", "stored_count")


def cpu_p95_backfill_job(
    spark: SparkSession,
    data_dir: str,
    settings: JobSettings = JobSettings(),
    output: str | None = None,
) -> DataFrame:
    """Backfill working copies of the serving tables from the archive; return the by-window table."""
    dataset = Dataset(spark, data_dir)
    root = output or generate_unique_path(spark, "backfill")
    tables = dataset.working_copies(root)
    backfill(
        dataset.readings(), tables, reading_quarantine_table(spark, root), settings
    )
    return tables.by_window.read().select(
        "window_end", "device_id", "window_start", "sample_count", "percentile95"
    )


def reconcile_late_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile working copies of the serving tables with dead-letter events; return the report."""
    dataset = Dataset(spark, data_dir)
    return reconcile(
        dataset.dead_letters(), dataset.readings(), dataset.working_copies()
    )


def _diff_against_stored(table: KeyedTable, recomputed: DataFrame) -> DataFrame:
    stored = table.read_near(recomputed).selectExpr(
        *METRIC_KEY,
        "percentile95 stored_p95",
        "sample_count stored_count",
        "true is_stored",
    )
    change_type = (
        F.when(F.col("is_stored").isNull(), "insert")
        .when(F.col("stored_p95") == F.col("percentile95"), "keep")
        .otherwise("update")
    )
    return recomputed.join(stored, list(METRIC_KEY), "left").select(
        *recomputed.columns,
        "stored_p95",
        "stored_count",
        change_type.alias("change_type"),
    )


def _filter_readings_near_late_events(
    late_events: DataFrame, readings: DataFrame, window_size_ms: int
) -> DataFrame:
    """Return the valid readings that may share a window with a late event from the same device."""
    period = floor_div(F.col("event_ms"), window_size_ms)
    nearby_period = F.explode(F.sequence(period - 1, period + 1))
    device_periods = late_events.select(
        "device_id", nearby_period.alias("period")
    ).distinct()
    return (
        readings.filter(
            is_valid_event() & _build_late_time_predicate(late_events, window_size_ms)
        )
        .withColumn("period", period)
        .join(broadcast_if_small(device_periods), device_periods.columns, "left_semi")
        .select(*EVENT_COLUMNS)
    )


def _build_late_time_predicate(late_events: DataFrame, window_size_ms: int) -> Column:
    """Build a predicate with one ``event_ms`` range per day with late events, for file skipping."""
    daily_bounds = late_events.groupBy(utc_date(F.col("event_ms"))).agg(
        F.min("event_ms"), F.max("event_ms")
    )
    time_ranges = daily_bounds.take(_MAX_SPANS + 1)
    if len(time_ranges) > _MAX_SPANS:
        return F.lit(True)
    predicates = (
        F.col("event_ms").between(low - window_size_ms, high + window_size_ms)
        for _, low, high in time_ranges
    )
    return reduce(or_, predicates, F.lit(False))


def _recompute_affected_windows(
    late_events: DataFrame, readings: DataFrame, settings: JobSettings
) -> DataFrame:
    """Recompute exact percentiles for the windows that contain a late event.

    A late event that is already archived still marks its windows as affected, but is counted once.
    """
    windows = settings.windows
    archived = readings.join(late_events, list(EVENT_COLUMNS), "left_semi").distinct()
    archived = archived.withColumn("is_archived", F.lit(True))
    flagged_late_events = late_events.join(
        archived, list(EVENT_COLUMNS), "left"
    ).withColumn("is_late", F.lit(True))
    events = readings.unionByName(flagged_late_events, allowMissingColumns=True)

    def first_window_if(condition: Column) -> Column:
        return F.when(condition, F.col("first_window")).otherwise(
            F.col("last_window") + 1
        )

    samples = as_samples(events, windows).withColumns(
        {
            "counted_since": first_window_if(F.col("is_archived").isNull()),
            "marks_since": first_window_if(F.col("is_late")),
        }
    )
    percentiles = sliding_exact(
        samples,
        "device_id",
        windows,
        Measure(
            "sample_count",
            {"percentile95": nearest_rank(settings.fraction)},
            "counted_since",
        ),
        Measure("letter_count", since="marks_since"),
    )
    return percentiles.filter(F.col("letter_count") > 0).select(
        "device_id",
        *window_bounds(windows),
        "sample_count",
        "percentile95",
        F.current_timestamp().alias("last_updated"),
    )
