"""End-to-end CLI tests, from raw message ingestion to query results."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import pytest

from fleetgauge import schemas
from fleetgauge.cli import main
from fleetgauge.cli.questions import EXIT_NOT_FOUND
from fleetgauge.cli.streams import JOBS_BY_SCHEMA
from fleetgauge.definitions import bounds_of, definition_of
from fleetgauge.sources import serving_tables
from fleetgauge.sources.cassandra import CassandraTable
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.topics import KafkaTopic
from fleetgauge.streaming.alerts import stream_overload_alerts
from fleetgauge.streaming.live_store import WRITES_AND_REQUESTS_SCHEMA
from fleetgauge.streaming.materialized import LatestTable
from fleetgauge.streaming.p95_job import cpu_p95_stream_job
from fleetgauge.streaming.window_views import stream_final_p95
from tests.comparison import assert_matches_sql
from tests.support import ManualFileTopic, at, epoch_ms, payload, collect_sorted_rows

EVENTS = [
    ("a", 0, 10.0),
    ("a", 290, 20.0),
    ("b", 291, 70.0),
    ("b", 300, 5.0),
    ("a", 1, 99.0),
]
READINGS = [
    (reading_id, 0, at(300 + reading_id), device_id, epoch_ms(at(minute)), usage)
    for reading_id, (device_id, minute, usage) in enumerate(EVENTS)
]
INPUTS = {
    schemas.READINGS_SCHEMA: READINGS,
    schemas.MESSAGES_SCHEMA: [(*row[:4], payload(*row[3:])) for row in READINGS],
    schemas.METRIC_WRITES_SCHEMA: [(1, at(9), "a", None, at(5), 95.0, None)],
    WRITES_AND_REQUESTS_SCHEMA: [(*[None] * 7, 1, at(9), "/metrics/top/3", None)],
}


@pytest.fixture
def run(spark, capsys):
    def run_command(command, expected_exit_code=0):
        assert main(command.split()) == expected_exit_code
        return capsys.readouterr().out.splitlines()

    return run_command


def prepare_stream_options(spark, tmp_path, schema):
    topic = ManualFileTopic(spark, tmp_path, schema)
    topic.send(INPUTS[schema])
    path_options = f"--source {topic.folder} --output {tmp_path}/out --checkpoint {tmp_path}/consumers"
    return f"{path_options} --start-at earliest --once"


def test_serving_table_lifecycle(spark, tmp_path, run):
    options = prepare_stream_options(spark, tmp_path, schemas.MESSAGES_SCHEMA)
    tables_option = f"--tables {tmp_path}/out"
    readings_option = f"--readings {tmp_path}/out/device_readings.parquet"
    run(f"stream {options}")
    run(f"stream archive {options}")

    top_devices = [json.loads(line) for line in run(f"top 5 {tables_option}")]
    assert [(row["device_id"], row["percentile95"]) for row in top_devices] == [
        ("b", 70),
        ("a", 20),
    ]
    assert (
        json.loads(run(f"device a {tables_option}")[0])["window_end"]
        == "2024-01-01T04:55:00.000Z"
    )
    assert run(f"device unknown {tables_option}", EXIT_NOT_FOUND) == []

    run(f"stream latest {options} --source {tmp_path}/out/metric_writes.parquet")
    latest_df = LatestTable(spark, f"{tmp_path}/out/latest_by_device.parquet").read()
    assert collect_sorted_rows(latest_df, "device_id", "window_end") == [
        ("a", at(295)),
        ("b", at(295)),
    ]

    change_counts = dict(
        json.loads(line).values()
        for line in run(f"reconcile {tables_option} {readings_option}")
    )
    assert change_counts == {"insert": 1, "update": 29}
    for command in (f"backfill {readings_option}", "repair", "compact", "expire"):
        run(f"{command} {tables_option}")
    assert (
        json.loads(run(f"device a {tables_option}")[0])["window_end"]
        == "2024-01-01T05:20:00.000Z"
    )
    obsolete_dirs = run(f"obsolete {tmp_path}/out/metrics_by_device.parquet")
    assert obsolete_dirs
    assert all(Path(path).is_dir() for path in obsolete_dirs)


def test_streams_from_json_lines_source(spark, tmp_path, run):
    topic_dir = tmp_path / "topic"
    tables_dir = f"{tmp_path}/out"
    topic_dir.mkdir()
    for name, events in (("backlog", [("skipped", 999, 1.0)]), ("news", EVENTS)):
        lines = [
            payload(device_id, epoch_ms(at(minute)), usage)
            for device_id, minute, usage in events
        ]
        (topic_dir / f"{name}.jsonl").write_text("\r\n".join([*lines, ""]))
        path_options = f"--source {topic_dir} --output {tables_dir} --checkpoint {tmp_path}/consumers"
        run(f"stream {path_options} --format lines --once")
    assert [
        json.loads(line)["device_id"] for line in run(f"top 9 --tables {tables_dir}")
    ] == ["b", "a"]
    assert Dataset(spark, tables_dir).dead_letters().count() == 1
    assert spark.read.parquet(f"{tables_dir}/quarantined_messages.parquet").isEmpty()


def test_chained_jobs_process_multi_file_batches_without_data_loss(
    spark, small_dir, tmp_path, run
):
    output_dir = f"{tmp_path}/out"
    Dataset(spark, small_dir).messages().repartition(8).write.parquet(
        f"{tmp_path}/topic"
    )
    options = f"--output {output_dir} --checkpoint {tmp_path}/consumers --start-at earliest --once"
    run(f"stream tap --source {tmp_path}/topic {options}")
    for job, source in (
        ("p95", "device_messages"),
        ("alerts", "metric_writes"),
        ("archive", "device_messages"),
        ("final", "device_readings"),
    ):
        assert len(Dataset(spark, output_dir).table(source).inputFiles()) > 1
        run(f"stream {job} --source {output_dir}/{source}.parquet {options}")

    dataset = Dataset(spark, output_dir)
    final_df, alerts_df = (
        dataset.table(name).drop("batch") for name in ("final_windows", "alerts")
    )
    serving_df = dataset.device_table().read().select(final_df.columns)
    assert_matches_sql(serving_df, bounds_of(cpu_p95_stream_job), small_dir)
    assert_matches_sql(alerts_df, definition_of(stream_overload_alerts), output_dir)
    assert_matches_sql(final_df, bounds_of(stream_final_p95), output_dir)


def test_supports_cassandra_and_kafka_backends(spark, tmp_path, run, monkeypatch):
    # Fake Cassandra with the Spark catalog and the Kafka broker with a local directory.
    spark.sql(f"CREATE DATABASE fleet LOCATION '{tmp_path}/database'")
    make_catalog_table = partial(CassandraTable, provider="parquet")
    monkeypatch.setattr(serving_tables, "CassandraTable", make_catalog_table)
    broker_dir = f"{tmp_path}/broker"
    record_path = f"{broker_dir}/partition=0/offset=0/timestamp=2024-01-01 00%3A00%3A00"
    monkeypatch.setattr(KafkaTopic, "PROVIDER", "parquet")
    monkeypatch.setattr(
        KafkaTopic,
        "_connection",
        lambda _: {"basePath": broker_dir, "path": record_path},
    )
    options = prepare_stream_options(spark, tmp_path, schemas.MESSAGES_SCHEMA)
    dead_letter_url = "kafka://stand-in/late"
    run(
        f"stream {options} --keyspace fleet --dead-letters {dead_letter_url} --group-id main"
    )
    run(f"stream archive {options}")

    assert collect_sorted_rows(
        KafkaTopic.at(dead_letter_url).read(spark), "message_key"
    ) == [("4",)]
    assert [
        json.loads(line)["device_id"] for line in run("top 5 --keyspace fleet")
    ] == ["b", "a"]
    assert json.loads(run("device b --keyspace fleet")[0])["percentile95"] == 70
    path_options = (
        f"--tables {tmp_path}/out --readings {tmp_path}/out/device_readings.parquet"
    )
    output_lines = run(
        f"reconcile {path_options} --keyspace fleet --letters {dead_letter_url}"
    )
    assert dict(json.loads(line).values() for line in output_lines) == {
        "insert": 1,
        "update": 29,
    }


def test_correct_flag_reconciles_late_data(spark, tmp_path, run):
    output_lines = run(
        f"stream {prepare_stream_options(spark, tmp_path, schemas.MESSAGES_SCHEMA)} --correct"
    )
    assert dict(json.loads(line).values() for line in output_lines) == {
        "insert": 1,
        "update": 29,
    }


@pytest.mark.parametrize(
    "schema", JOBS_BY_SCHEMA, ids=["messages", "readings", "writes", "requests"]
)
def test_every_streaming_job_commits_a_batch(spark, tmp_path, run, schema):
    options = prepare_stream_options(spark, tmp_path, schema)
    for job in JOBS_BY_SCHEMA[schema]:
        run(f"stream {job} {options}")
        assert (tmp_path / "consumers" / job / "stream" / "commits" / "0").exists()


def test_loaded_tables_return_same_results_as_exports(small_dir, tmp_path, run):
    run(f"load --data {small_dir} --tables {tmp_path}")
    for query in ("top 3", "device device-7"):
        expected = run(f"{query} --tables {small_dir}")
        assert expected
        assert run(f"{query} --tables {tmp_path}") == expected


def test_report_prints_to_stdout_or_writes_parquet(spark, small_dir, tmp_path, run):
    assert "device_count" in run(f"report latest_window_end --data {small_dir}")[1]
    run(f"report latest_window_end --data {small_dir} --output {tmp_path}/report")
    assert spark.read.parquet(f"{tmp_path}/report").count() == 1


def test_reads_options_from_file(spark, odd_dir, tmp_path, run):
    options = "--table=device_readings --key=topic_partition --time=received_at --measure=cpu_usage"
    (tmp_path / "options").write_text(
        "\n".join([*options.split(), "--window=1d", "--slide=1d"])
    )
    run(f"quantile @{tmp_path}/options --data {odd_dir} --output {tmp_path}/report")
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert sorted(row.topic_partition for row in report_df.collect()) == [
        0,
        0,
        1,
        1,
        4,
        4,
    ]


@pytest.mark.parametrize(
    "command",
    [
        "top ten --tables {folder}",
        "top 10 --tables {folder}",
        "compact --tables {folder}",
        "report no_such_report --data {folder}",
        "stream --source {folder} --output {folder} --window 30",
        "stream --source {folder} --output {folder} --fraction 95",
        "stream --source {folder} --output {folder} --correct",
        "reconcile --tables {folder} --readings {folder}",
        "stream alerts --source kafka://broker/topic --output {folder}",
    ],
)
def test_invalid_commands_exit_with_usage_error(spark, tmp_path, capsys, command):
    with pytest.raises(SystemExit, match="2"):
        main(command.format(folder=tmp_path).split())
    assert "error:" in capsys.readouterr().err
