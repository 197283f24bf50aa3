"""Consistency checks and repairs for the separately written by-device and by-window tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.rows import coalesce_structs
from fleetgauge.operators.scans import with_row_number
from fleetgauge.operators.writes import full_outer_join_as_structs
from fleetgauge.schemas import METRIC_COLUMNS, METRIC_VALUE_COLUMNS, METRIC_KEY
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import ServingTables
from fleetgauge.sources.workspace import run_concurrently, write_table


def find_layout_mismatches(by_device: DataFrame, by_window: DataFrame) -> DataFrame:
    """Return the keys that are missing from one table or whose values differ between the two."""
    device_row = F.col("by_device")
    window_row = F.col("by_window")
    mismatch_type = (
        F.when(window_row.isNull(), "only_by_device")
        .when(device_row.isNull(), "only_by_window")
        .when(
            device_row["percentile95"].eqNullSafe(window_row["percentile95"]),
            "metadata_differs",
        )
        .otherwise("value_differs")
    )
    return (
        full_outer_join_as_structs(by_device=by_device, by_window=by_window)
        .filter(~device_row.eqNullSafe(window_row))
        .select(
            *METRIC_KEY,
            mismatch_type.alias("problem"),
            device_row["percentile95"].alias("p95_by_device"),
            window_row["percentile95"].alias("p95_by_window"),
        )
    )


def reconcile_rows(by_device: DataFrame, by_window: DataFrame) -> DataFrame:
    """Return the reconciled row for each key, with flags for the tables that need it upserted.

    The most recently updated row takes precedence, and ties go to the by-device row. Its null
    fields are filled from the other row.
    """
    device_row = F.col("by_device")
    window_row = F.col("by_window")
    latest_update = F.greatest(device_row["last_updated"], window_row["last_updated"])
    reconciled_row = F.when(
        device_row["last_updated"].eqNullSafe(latest_update),
        coalesce_structs(device_row, window_row, METRIC_VALUE_COLUMNS),
    ).otherwise(coalesce_structs(window_row, device_row, METRIC_VALUE_COLUMNS))
    return (
        full_outer_join_as_structs(by_device=by_device, by_window=by_window)
        .withColumn("agreed", reconciled_row)
        .select("*", "agreed.*")
        .select(
            *METRIC_COLUMNS,
            (~device_row.eqNullSafe(F.col("agreed"))).alias("fix_by_device"),
            (~window_row.eqNullSafe(F.col("agreed"))).alias("fix_by_window"),
        )
    )


def repair(tables: ServingTables, report_path: str | None = None) -> DataFrame:
    """Upsert missing and stale rows in each table, then verify that the tables match."""
    by_device = tables.by_device
    by_window = tables.by_window
    reconciled_df = write_table(
        reconcile_rows(by_device.read(), by_window.read()), report_path
    )
    run_concurrently(
        reconciled_df.sparkSession,
        lambda: by_device.upsert(reconciled_df.filter("fix_by_device")),
        lambda: by_window.upsert(reconciled_df.filter("fix_by_window")),
    )
    if not find_layout_mismatches(by_device.read(), by_window.read()).isEmpty():
        raise RuntimeError(
            "the tables still differ after the repair; is another job writing them?"
        )
    return reconciled_df


def layout_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between the two stored serving tables."""
    dataset = Dataset(spark, data_dir)
    return find_layout_mismatches(dataset.by_device(), dataset.by_window())


def repair_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair working copies of the serving tables and return the reconciled rows."""
    return repair(Dataset(spark, data_dir).working_copies())


def rebuild_window_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the by-window table from the by-device table; return its rows numbered per window."""
    table = ServingTables.at(spark, output).by_window
    table.replace(Dataset(spark, data_dir).by_device())
    numbered_df = with_row_number(
        table.read(), ["window_end"], [F.desc("device_id")], "row_in_window"
    )
    return numbered_df.select(
        table.folders.name,
        "window_end",
        "row_in_window",
        "device_id",
        *METRIC_VALUE_COLUMNS,
    )
