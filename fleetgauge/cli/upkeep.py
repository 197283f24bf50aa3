"""Maintenance commands for the serving tables: loading, corrections, retention and compaction."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schemas
from fleetgauge.cli import options as shared
from fleetgauge.plans.upkeep import corrections, layouts, retention
from fleetgauge.sources import files
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import ServingTables
from fleetgauge.sources.tables import BatchLog
from fleetgauge.sources.versions import VersionListing
from fleetgauge.streaming.consumer import list_obsolete_state


def load(spark: SparkSession, options: Namespace) -> None:
    """Load the serving tables from plain Parquet exports."""
    Dataset(spark, options.data).working_copies(options.tables)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Recompute every window that contains an archived reading, regardless of lateness."""
    corrections.backfill(
        _load_readings(spark, options),
        shared.get_serving_tables(spark, options, options.tables),
        corrections.reading_quarantine_table(spark, options.tables),
        shared.build_job_settings(options),
    )


def reconcile(spark: SparkSession, options: Namespace) -> None:
    """Recompute the windows affected by dead letters and print counts by change type."""
    dlq = shared.dead_letters(spark, options.letters, options.tables)
    if isinstance(dlq, BatchLog) and not files.exists(spark, dlq.path):
        raise ValueError(f"there are no dead letters at {dlq.path}")
    changes = corrections.reconcile(
        dlq.read(),
        _load_readings(spark, options),
        shared.get_serving_tables(spark, options, options.tables),
        shared.build_job_settings(options),
        options.report,
    )
    shared.print_json(changes.groupBy("change_type").count())


def repair(spark: SparkSession, options: Namespace) -> None:
    """Repair inconsistencies between the two serving tables."""
    layouts.repair(_open_existing_tables(spark, options))


def expire(spark: SparkSession, options: Namespace) -> None:
    """Replace expired windows in both serving tables with hourly rollups."""
    tables = _open_existing_tables(spark, options)
    history = retention.hourly_history(
        spark, f"{options.tables}/hourly_history.parquet"
    )
    for table in (tables.by_device, tables.by_window):
        retention.expire(table, history, options.keep_hours)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge all pending upserts into the serving tables to speed up reads."""
    tables = _open_existing_tables(spark, options)
    tables.by_device.compact()
    tables.by_window.compact()


def obsolete(spark: SparkSession, options: Namespace) -> None:
    """List obsolete table and checkpoint directories without deleting them."""
    for path in options.paths:
        for directory in (
            *VersionListing(spark, path).obsolete(),
            *list_obsolete_state(spark, path),
        ):
            print(directory)


def register(subparsers: shared.Commands) -> None:
    parsers = {
        handler: shared.add_command(subparsers, handler)
        for handler in (load, backfill, reconcile, repair, expire, compact)
    }
    for parser in parsers.values():
        shared.add_tables_arg(parser)
    for handler in (backfill, reconcile):
        parsers[handler].add_argument(
            "--readings", required=True, help="the archive, in Parquet"
        )
        shared.add_keyspace_arg(parsers[handler])
        shared.add_settings_args(parsers[handler])
    parsers[load].add_argument(
        "--data", required=True, help="the folder that holds the exports"
    )
    parsers[reconcile].add_argument(
        "--letters", help="another folder, or kafka://servers/topic"
    )
    parsers[reconcile].add_argument(
        "--report", help="a new folder for the list of windows"
    )
    parsers[expire].add_argument(
        "--keep-hours", type=shared.count, default=retention.RETENTION_HOURS
    )

    parser = shared.add_command(subparsers, obsolete)
    parser.add_argument(
        "paths", nargs="+", help="folders of tables, or checkpoints of consumers"
    )


def _load_readings(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(schemas.READINGS_SCHEMA).parquet(options.readings)


def _open_existing_tables(spark: SparkSession, options: Namespace) -> ServingTables:
    tables = ServingTables.at(spark, options.tables)
    if not (tables.by_device.exists() or tables.by_window.exists()):
        raise ValueError(
            f"{options.tables} holds no serving tables; load or stream makes them"
        )
    return tables
