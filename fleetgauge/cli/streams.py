"""The ``stream`` command, which runs a streaming job with its source and sinks."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import schemas
from fleetgauge.cli import options as shared
from fleetgauge.plans.serving.as_of import RESPONSES_SCHEMA
from fleetgauge.plans.serving.top_lists import top_index
from fleetgauge.sources.serving_tables import HOURLY_PARTITIONING
from fleetgauge.sources.tables import BatchLog
from fleetgauge.sources.topics import FileTopic, KafkaTopic, Topic
from fleetgauge.sources.workspace import get_shared_dir
from fleetgauge.streaming import (
    alerts,
    device_watch,
    intake,
    live_store,
    materialized,
    p95_job,
    window_views,
)
from fleetgauge.streaming.consumer import START_POSITIONS, Consumer

# Job names, grouped by the schema of their source topic.
JOBS_BY_SCHEMA = {
    schemas.MESSAGES_SCHEMA: ("p95", "dead-letters", "archive", "tap"),
    schemas.READINGS_SCHEMA: (
        "dedupe",
        "final",
        "preview",
        "changelog",
        "fleet",
        "silences",
        "heavy",
    ),
    schemas.METRIC_WRITES_SCHEMA: ("sink", "top-index", "latest", "alerts"),
    live_store.WRITES_AND_REQUESTS_SCHEMA: ("serve",),
}

_SCHEMA_BY_JOB = {
    job: schema for schema, jobs in JOBS_BY_SCHEMA.items() for job in jobs
}


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job. The default job writes per-device p95 to the serving tables."""
    if options.correct and not (options.once and options.job == "p95"):
        raise ValueError("--correct needs the job p95 and --once")
    consumer = Consumer(
        spark,
        _get_source_topic(options),
        options.name or options.group_id or options.job,
        options.checkpoint or f"{get_shared_dir(spark)}/consumers",
        options.start_at,
        None if options.once else options.interval,
    )
    _start(consumer, options).awaitTermination()
    if options.correct:
        changes = _build_p95_outputs(spark, options).correct(
            shared.build_job_settings(options)
        )
        shared.print_json(changes.groupBy("change_type").count())


def register(subparsers: shared.Commands) -> None:
    parser = shared.add_command(subparsers, stream)
    parser.add_argument("job", nargs="?", choices=list(_SCHEMA_BY_JOB), default="p95")
    parser.add_argument(
        "--source", required=True, help="a folder, or kafka://servers/topic"
    )
    parser.add_argument(
        "--format", default="parquet", help="of source files; lines is bare JSON"
    )
    parser.add_argument(
        "--group-id", help="a fixed consumer group; it also names the consumer"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    parser.add_argument("--dead-letters", help="a folder, or kafka://servers/topic")
    parser.add_argument(
        "--correct",
        action="store_true",
        help="p95 with --once: archive, then fold in dead letters",
    )
    parser.add_argument("--name", help="of the consumer; by default that of the job")
    parser.add_argument(
        "--checkpoint", help="a shared folder; by default in spark.checkpoint.dir"
    )
    parser.add_argument("--start-at", choices=START_POSITIONS, default="latest")
    parser.add_argument(
        "--interval", type=shared.duration, default=timedelta(minutes=1)
    )
    parser.add_argument(
        "--once", action="store_true", help="read what is there, then stop"
    )
    shared.add_keyspace_arg(parser)
    shared.add_settings_args(parser)


def _get_source_topic(options: Namespace) -> Topic:
    schema = _SCHEMA_BY_JOB[options.job]
    if not options.source.startswith(KafkaTopic.SCHEME):
        return FileTopic(options.source, schema, options.format)
    if schema != schemas.MESSAGES_SCHEMA:
        raise ValueError(
            f"only these jobs read from Kafka: {', '.join(JOBS_BY_SCHEMA[schemas.MESSAGES_SCHEMA])}"
        )
    return KafkaTopic.at(options.source, options.group_id)


def _build_p95_outputs(spark: SparkSession, options: Namespace) -> p95_job.JobOutputs:
    root = options.output
    archive = intake.archive_table(spark, f"{root}/device_readings.parquet")
    return replace(
        p95_job.JobOutputs.at(spark, root),
        tables=shared.get_serving_tables(spark, options, root, HOURLY_PARTITIONING),
        dead_letters=shared.dead_letters(spark, options.dead_letters, root),
        archive=archive if options.correct else None,
    )


def _start(consumer: Consumer, options: Namespace) -> StreamingQuery:
    spark = consumer.spark
    settings = shared.build_job_settings(options)

    def table_path(name: str) -> str:
        return f"{options.output}/{name}.parquet"

    def open_log(name: str, schema: str) -> BatchLog:
        return BatchLog(spark, table_path(name), schema)

    outputs = _build_p95_outputs(spark, options)
    tables = outputs.tables
    match options.job:
        case "p95":
            return p95_job.start_p95_job(consumer, outputs, settings)
        case "dead-letters":
            return p95_job.start_dead_letter_job(
                consumer, outputs.dead_letters, settings
            )
        case "archive":
            archive = intake.archive_table(spark, table_path("device_readings"))
            quarantine = open_log("unarchived_messages", schemas.QUARANTINE_SCHEMA)
            return intake.start_archive(consumer, archive, quarantine)
        case "tap":
            return intake.start_tap(
                consumer, open_log("device_messages", schemas.MESSAGES_SCHEMA)
            )
        case "dedupe":
            return intake.start_dedupe(
                consumer, open_log("distinct_readings", intake.DEDUPED_READINGS_SCHEMA)
            )
        case "final":
            sink = open_log("final_windows", window_views.WINDOW_RESULTS_SCHEMA)
            return window_views.start_final_windows(consumer, sink, settings)
        case "preview":
            preview = window_views.preview_table(spark, table_path("open_windows"))
            return window_views.start_preview(consumer, preview, settings)
        case "changelog":
            sink = open_log("window_revisions", window_views.FIRINGS_SCHEMA)
            return window_views.start_changelog(consumer, sink, settings)
        case "fleet":
            sink = open_log("fleet_windows", window_views.FLEET_RESULTS_SCHEMA)
            return window_views.start_final_windows(
                consumer, sink, settings, pooled=True
            )
        case "silences":
            inactivity = device_watch.inactivity_table(spark, table_path("silences"))
            return device_watch.start_silence_watch(
                consumer, inactivity, settings.windows.size
            )
        case "heavy":
            heavy_hitters = device_watch.heavy_hitter_table(
                spark, table_path("heavy_devices")
            )
            return device_watch.start_heavy_device_watch(consumer, heavy_hitters)
        case "sink":
            return materialized.start_serving_sink(consumer, tables)
        case "top-index":
            index = top_index(spark, table_path("top_devices"))
            return materialized.start_top_index(consumer, tables.by_window, index)
        case "latest":
            latest = materialized.LatestTable(spark, table_path("latest_by_device"))
            return materialized.start_latest_by_device(
                consumer, tables.by_device.read(), latest
            )
        case "alerts":
            return alerts.start_overload_alerts(
                consumer, open_log("alerts", alerts.TRANSITIONS_SCHEMA)
            )
        case "serve":
            return live_store.start_live_store(
                consumer, tables, open_log("answers", RESPONSES_SCHEMA)
            )
