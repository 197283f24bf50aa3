"""Argument parsing and output helpers shared by the CLI commands."""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.settings import JobSettings, Lateness, Windows
from fleetgauge.sources.serving_tables import DAILY_PARTITIONING, ServingTables
from fleetgauge.sources.tables import BatchLog, Folders
from fleetgauge.sources.topics import KafkaTopic, LetterTopic

Commands = argparse._SubParsersAction

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def get_docstring_summary(function: Callable[..., object]) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def add_command(
    subparsers: Commands, handler: Callable[..., int | None]
) -> argparse.ArgumentParser:
    """Add a subcommand that takes its name and help text from its handler function."""
    parser = subparsers.add_parser(
        handler.__name__,
        help=get_docstring_summary(handler),
        description=handler.__doc__,
    )
    parser.set_defaults(run=handler)
    return parser


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``30m`` or ``2h``."""
    match = re.fullmatch(rf"([0-9]+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"expected a duration such as 90s or 30m, got {text!r}"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def count(text: str) -> int:
    """Parse a non-negative integer."""
    if not re.fullmatch("[0-9]+", text):
        raise argparse.ArgumentTypeError(f"expected a number from 0 up, got {text!r}")
    return int(text)


def add_settings_args(
    parser: argparse.ArgumentParser, defaults: JobSettings = JobSettings()
) -> None:
    group = parser.add_argument_group("what to compute")
    for flag, value, help_text in (
        ("--window", defaults.windows.size, "length of a window"),
        ("--slide", defaults.windows.slide, "time between the starts of windows"),
        (
            "--out-of-order",
            defaults.lateness.out_of_order,
            "wait before a window is published",
        ),
        (
            "--allowed-lateness",
            defaults.lateness.allowed,
            "further time in which it is revised",
        ),
    ):
        group.add_argument(
            flag, type=duration, default=value, help=f"{help_text} (%(default)s)"
        )
    group.add_argument(
        "--fraction",
        type=float,
        default=defaults.fraction,
        help="the percentile (%(default)s)",
    )


def build_job_settings(options: argparse.Namespace) -> JobSettings:
    return JobSettings(
        Windows(options.window, options.slide),
        Lateness(options.out_of_order, options.allowed_lateness),
        options.fraction,
    )


def add_tables_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tables", required=True, help="the folder that holds the serving tables"
    )


def add_keyspace_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keyspace", help="catalog.keyspace, to keep the results in Cassandra"
    )


def get_serving_tables(
    spark: SparkSession,
    options: argparse.Namespace,
    root: str,
    partitioning: Folders = DAILY_PARTITIONING,
) -> ServingTables:
    """Return the serving tables in Cassandra if a keyspace is set, otherwise under ``root``."""
    if options.keyspace:
        return ServingTables.in_cassandra(spark, options.keyspace)
    return ServingTables.at(spark, root, partitioning)


def dead_letters(
    spark: SparkSession, uri: str | None, root: str
) -> BatchLog | LetterTopic:
    """Return the dead-letter queue: a Kafka topic or a directory, by default under ``root``."""
    if uri and uri.startswith(KafkaTopic.SCHEME):
        return LetterTopic(spark, KafkaTopic.at(uri))
    return BatchLog(
        spark, uri or f"{root}/late_messages.parquet", schemas.DEAD_LETTERS_SCHEMA
    )


def add_output_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result; else a few rows print"
    )


def write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def print_json(df: DataFrame) -> int:
    """Print each row as a line of JSON and return the row count."""
    json_df = df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"})
    )
    row_count = 0
    for (line,) in json_df.toLocalIterator():
        print(line)
        row_count += 1
    return row_count
