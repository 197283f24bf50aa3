"""Read-only commands: serving table lookups and reports."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from fleetgauge.catalog import discover_entry_points
from fleetgauge.cli import options as shared
from fleetgauge.plans.percentiles.windowed import (
    QuantileReport,
    configured_window_quantile,
)
from fleetgauge.plans.serving.lookups import look_up_device
from fleetgauge.plans.serving.top_lists import get_latest_top_n
from fleetgauge.settings import JobSettings
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import ServingTables
from fleetgauge.sources.tables import Table

EXIT_NOT_FOUND = 4


def device(spark: SparkSession, options: Namespace) -> int:
    """Print a device's latest result as JSON. Exit with status 4 if the device is not found."""
    by_device, _ = _open_tables(spark, options)
    return (
        0
        if shared.print_json(look_up_device(by_device, options.device_id))
        else EXIT_NOT_FOUND
    )


def top(spark: SparkSession, options: Namespace) -> None:
    """Print the top N devices by CPU usage in the latest window as JSON lines."""
    _, by_window = _open_tables(spark, options)
    top_devices = get_latest_top_n(by_window.read_newest(), options.n)
    shared.print_json(top_devices.orderBy("top_rank"))


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a report or dry-run a job on a directory of tables, without modifying the input."""
    shared.write_or_show(
        discover_entry_points()[options.name](spark, options.data), options
    )


def quantile(spark: SparkSession, options: Namespace) -> None:
    """Compute a sliding-window percentile over any event table."""
    settings = shared.build_job_settings(options)
    columns = (options.key, options.time, options.measure)
    config = QuantileReport(
        options.table, *columns, settings.windows, settings.fraction
    )
    shared.write_or_show(
        configured_window_quantile(spark, options.data, config), options
    )


def register(subparsers: shared.Commands) -> None:
    parser = shared.add_command(subparsers, device)
    parser.add_argument("device_id")
    _add_storage_args(parser)

    parser = shared.add_command(subparsers, top)
    parser.add_argument("n", type=shared.count)
    _add_storage_args(parser)

    parser = shared.add_command(subparsers, report)
    entry_points = discover_entry_points()
    parser.add_argument("name", choices=entry_points, metavar="NAME")
    parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:29}{shared.get_docstring_summary(function)}"
        for name, function in entry_points.items()
    )
    shared.add_output_arg(parser)

    parser = shared.add_command(subparsers, quantile)
    defaults = QuantileReport()
    parser.add_argument("--data", required=True, help="the folder that holds the table")
    for name in ("table", "key", "time", "measure"):
        parser.add_argument(
            f"--{name}", default=getattr(defaults, name), help="(%(default)s)"
        )
    shared.add_settings_args(
        parser, JobSettings(defaults.windows, fraction=defaults.fraction)
    )
    shared.add_output_arg(parser)


def _add_storage_args(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--tables", help="the folder that holds the serving tables")
    group.add_argument(
        "--keyspace", help="catalog.keyspace, if they are kept in Cassandra"
    )


def _open_tables(spark: SparkSession, options: Namespace) -> tuple[Table, Table]:
    """Return the by-device and by-window serving tables."""
    if options.keyspace:
        tables = ServingTables.in_cassandra(spark, options.keyspace)
        return tables.by_device, tables.by_window
    dataset = Dataset(spark, options.tables)
    return dataset.device_table(), dataset.window_table()
