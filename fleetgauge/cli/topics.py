"""Input topic commands: repartitioning and consumer lag monitoring."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from fleetgauge import schemas
from fleetgauge.cli import options as shared
from fleetgauge.plans.ingest import consumer_lag
from fleetgauge.plans.ingest.repartition import (
    DEFAULT_NUM_PARTITIONS,
    repartition_messages,
)
from fleetgauge.sources.topics import KafkaTopic
from fleetgauge.sources.workspace import staged


def repartition(spark: SparkSession, options: Namespace) -> None:
    """Copy a topic into more partitions, keyed by device and preserving per-device order."""
    if not options.source.startswith(KafkaTopic.SCHEME):
        messages = spark.read.schema(schemas.MESSAGES_SCHEMA).parquet(options.source)
        repartition_messages(messages, options.target, options.partitions)
        return
    # The topic may still be growing, so write and validate the copy from a single snapshot.
    with staged(KafkaTopic.at(options.source).read(spark)) as messages:
        repartition_messages(messages, options.target, options.partitions)


def lag(spark: SparkSession, options: Namespace) -> None:
    """Measure consumer group lag per partition and minute, and store checks that raise an alert."""
    lag_checks = consumer_lag.monitor_consumer_lag(
        spark.read.parquet(options.messages),
        spark.read.schema(consumer_lag.COMMITS_SCHEMA).parquet(options.commits),
        options.group_id,
        consumer_lag.lag_alert_table(spark, options.alerts),
        options.alert_after,
    )
    shared.write_or_show(lag_checks, options)


def register(subparsers: shared.Commands) -> None:
    parser = shared.add_command(subparsers, repartition)
    parser.add_argument(
        "--source", required=True, help="Parquet, or kafka://servers/topic"
    )
    parser.add_argument("--target", required=True, help="a new folder for the copy")
    parser.add_argument(
        "--partitions", type=shared.count, default=DEFAULT_NUM_PARTITIONS
    )

    parser = shared.add_command(subparsers, lag)
    parser.add_argument(
        "--messages", required=True, help="all of the topic's, in Parquet"
    )
    parser.add_argument(
        "--commits", required=True, help=f"Parquet of {consumer_lag.COMMITS_SCHEMA}"
    )
    parser.add_argument("--group-id", required=True, help="the consumer group")
    parser.add_argument("--alerts", required=True, help="the folder of the alert table")
    parser.add_argument(
        "--alert-after", type=shared.duration, default=consumer_lag.ALERT_AFTER
    )
    shared.add_output_arg(parser)
