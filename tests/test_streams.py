"""Tests for topic consumers and stateful streaming jobs."""

from __future__ import annotations

import shutil
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge import schemas
from fleetgauge.definitions import definition_of
from fleetgauge.plans.serving.as_of import RESPONSES_SCHEMA
from fleetgauge.plans.serving.top_lists import top_index
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import ServingTables
from fleetgauge.sources.tables import BatchLog
from fleetgauge.sources.topics import FileTopic, KafkaTopic, kafka_records_to_messages
from fleetgauge.streaming import alerts, device_watch, intake, live_store, materialized
from fleetgauge.streaming.consumer import list_obsolete_state
from tests.comparison import assert_matches_sql
from tests.support import ManualFileTopic, at, create_df, collect_sorted_rows


def make_message(message_id):
    return message_id, 0, at(message_id), None, None


def make_reading(reading_id, minute, device="a", usage=1.0):
    return reading_id, 0, at(minute), device, 1000, usage


def write(write_id, device, minute, value):
    return write_id, at(100 + write_id), device, None, at(minute), value, None


def test_start_at_latest_skips_backlog_only_on_first_run(spark, tmp_path):
    topic = ManualFileTopic(spark, tmp_path, schemas.MESSAGES_SCHEMA, start_at="latest")
    log = BatchLog(spark, f"{tmp_path}/log", schemas.MESSAGES_SCHEMA)
    topic.send([make_message(1)])
    # Add a corrupt file so the job fails if it reads the backlog.
    (topic.folder / "damaged.parquet").write_text("not Parquet")
    topic.run(intake.start_tap, log)
    for message_id in (2, 3):
        topic.send([make_message(message_id)])
        topic.run(intake.start_tap, log)
    assert collect_sorted_rows(log.read(), "message_id") == [(2,), (3,)]


def test_consumer_with_new_checkpoint_appends_to_existing_log(spark, tmp_path):
    topic = ManualFileTopic(spark, tmp_path, schemas.MESSAGES_SCHEMA)
    log = BatchLog(spark, f"{tmp_path}/log", schemas.MESSAGES_SCHEMA)
    topic.send([make_message(1)])
    topic.run(intake.start_tap, log)
    topic.consumer = replace(topic.consumer, checkpoint_root=f"{tmp_path}/afresh")
    topic.run(intake.start_tap, log)
    assert collect_sorted_rows(log.read(), "message_id") == [(1,), (1,)]


def test_large_jsonl_file_is_split_and_preserves_line_order(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    topic = ManualFileTopic(spark, tmp_path, schemas.MESSAGES_SCHEMA)
    topic.consumer = replace(
        topic.consumer, topic=FileTopic(str(topic.folder), format="lines")
    )
    (topic.folder / "large.jsonl").write_text("\n".join(map(str, range(1000))))
    log = BatchLog(spark, f"{tmp_path}/log", schemas.MESSAGES_SCHEMA)
    topic.run(intake.start_tap, log)
    assert len(log.read().inputFiles()) == 4
    payload_by_id = dict(collect_sorted_rows(log.read(), "message_id", "payload"))
    assert list(payload_by_id.values()) == list(map(str, range(1000)))


def test_running_dedupe_keeps_one_state_version_and_evicts_old_readings(
    spark, tmp_path
):
    topic = ManualFileTopic(
        spark, tmp_path, schemas.READINGS_SCHEMA, interval=timedelta(milliseconds=50)
    )
    log = BatchLog(spark, f"{tmp_path}/log", intake.DEDUPED_READINGS_SCHEMA)
    query = intake.start_dedupe(topic.consumer, log)
    try:
        for batch in (
            [make_reading(1, 0), make_reading(2, 0, usage=2.0)],
            [make_reading(3, 10)],
            [make_reading(4, 20), make_reading(5, 30.001)],
        ):
            topic.send(batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(log.read(), "reading_id") == [(1,), (2,), (5,)]
    (state_dir,) = Path(topic.consumer.checkpoint, "state").iterdir()
    assert collect_sorted_rows(
        spark.read.parquet(f"{state_dir}/recent"), "received_at"
    ) == [(at(30.001),)]
    assert list_obsolete_state(spark, topic.consumer.checkpoint) == []


def test_inactivity_period_is_recorded_while_open_and_closed_on_resume(spark, tmp_path):
    topic = ManualFileTopic(spark, tmp_path, schemas.READINGS_SCHEMA)
    inactivity = device_watch.inactivity_table(spark, f"{tmp_path}/silences")

    def run_batch(*readings):
        topic.send(readings)
        topic.run(device_watch.start_silence_watch, inactivity)
        return collect_sorted_rows(
            inactivity.read(), "device_id", "silent_since", "resumed_at"
        )

    assert run_batch(make_reading(1, 0, "a"), make_reading(2, 30, "b")) == []
    assert run_batch(make_reading(3, 31, "b")) == [("a", at(0), None)]
    assert run_batch(make_reading(4, 45, "a")) == [("a", at(0), at(45))]
    assert len(list_obsolete_state(spark, topic.consumer.checkpoint)) == 2


def test_alert_survives_restart_and_ignores_stale_windows(spark, tmp_path):
    topic = ManualFileTopic(spark, tmp_path, schemas.METRIC_WRITES_SCHEMA)
    log = BatchLog(spark, f"{tmp_path}/log", alerts.TRANSITIONS_SCHEMA)
    for batch in (
        [write(1, "a", 5, 90.0)],
        [write(2, "a", 4, 10.0), write(3, "a", 6, 80.0), write(4, "a", 6, 95.0)],
        [write(5, "a", 6, 79.9)],
    ):
        topic.send(batch)
        topic.run(alerts.start_overload_alerts, log)
    assert collect_sorted_rows(log.read(), "write_id", "transition") == [
        (1, "raised"),
        (5, "cleared"),
    ]


def test_serving_sink_recovers_from_failure_between_table_upserts(
    spark, tmp_path, monkeypatch
):
    def fail_upsert(_):
        raise OSError("the table cannot be reached")

    topic = ManualFileTopic(spark, tmp_path, schemas.METRIC_WRITES_SCHEMA)
    tables = ServingTables.at(spark, f"{tmp_path}/tables")
    topic.send([write(1, "a", 5, 1.0), write(2, "a", 5, 2.0), write(3, "a", 5, None)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="reached"
    ):
        patch.setattr(tables.by_window, "upsert", fail_upsert)
        topic.run(materialized.start_serving_sink, tables)
    assert (tables.by_device.read().count(), tables.by_window.read().count()) == (1, 0)
    topic.run(materialized.start_serving_sink, tables)
    for table in (tables.by_device, tables.by_window):
        assert collect_sorted_rows(table.read(), "device_id", "percentile95") == [
            ("a", 2.0)
        ]


def test_top_index_promotes_next_device_when_value_drops(spark, tmp_path):
    topic = ManualFileTopic(spark, tmp_path, schemas.METRIC_WRITES_SCHEMA)
    by_window = ServingTables.at(spark).by_window
    index = top_index(spark)
    initial_rows = [
        write(0, device, 5, value) for device, value in zip("abc", (9.0, 8.0, 7.0))
    ]
    by_window.replace(create_df(spark, initial_rows, schemas.METRIC_WRITES_SCHEMA))
    topic.send([write(1, "a", 5, 1.0)])
    topic.run(materialized.start_top_index, by_window, index, 2)
    assert collect_sorted_rows(index.read(), "top_rank", "device_id") == [
        (1, "b"),
        (2, "c"),
    ]


def test_latest_table_writes_only_changed_devices(spark, tmp_path):
    latest = materialized.LatestTable(spark, f"{tmp_path}/latest")
    initial_rows = [write(0, device, 5, 1.0) for device in "abcde"]
    latest.fill(create_df(spark, initial_rows, schemas.METRIC_WRITES_SCHEMA))
    writes = [write(1, "a", 6, None), write(2, "b", 5, 2.0), write(3, "c", 4, 9.0)]
    latest.apply(
        create_df(
            spark, [*writes, write(4, "d", 5, None)], schemas.METRIC_WRITES_SCHEMA
        )
    )
    written_df = spark.read.parquet(latest.table.versions().paths[-1])
    assert collect_sorted_rows(written_df, "device_id") == [("a",), ("b",)]
    p95_by_device = dict(
        collect_sorted_rows(latest.read(), "device_id", "percentile95")
    )
    assert p95_by_device == {"a": None, "b": 2.0, "c": 1.0, "d": 1.0, "e": 1.0}


def test_retried_batch_emits_point_in_time_responses_exactly_once(
    spark, tmp_path, monkeypatch
):
    def fail_upsert(_):
        raise OSError("the table cannot be reached")

    def make_request(request_id, minute, path):
        return *[None] * 7, request_id, at(100 + minute), f"/metrics/{path}", None

    topic = ManualFileTopic(spark, tmp_path, live_store.WRITES_AND_REQUESTS_SCHEMA)
    tables = ServingTables.at(spark, f"{tmp_path}/tables")
    response_log = BatchLog(spark, f"{tmp_path}/answers", RESPONSES_SCHEMA)
    writes = [write(1, "a", 5, 9.0), write(2, "b", 5, 5.0), write(3, "a", 5, 1.0)]
    requests = [
        make_request(1, 0, "devices/a"),
        make_request(2, 2, "devices/a"),
        make_request(3, 2, "top/1"),
    ]
    topic.send([*writes, *requests, make_request(4, 3, "top/1")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="reached"
    ):
        patch.setattr(tables.by_window, "upsert", fail_upsert)
        topic.run(live_store.start_live_store, tables, response_log)
    topic.run(live_store.start_live_store, tables, response_log)
    result = collect_sorted_rows(
        response_log.read(), "request_id", "answer_rank", "percentile95"
    )
    assert result == [(1, 0, None), (2, 1, 9.0), (3, 1, 9.0), (4, 1, 5.0)]
    assert tables.by_window.read().count() == 2


def test_existing_rows_are_served_when_write_stream_is_empty(
    spark, odd_dir, empty_dir, tmp_path
):
    shutil.copytree(odd_dir, tmp_path, dirs_exist_ok=True)
    shutil.copy(f"{empty_dir}/metric_writes.parquet", tmp_path)
    for query in (
        materialized.stream_top_devices_index,
        materialized.stream_latest_by_device,
    ):
        assert_matches_sql(
            query(spark, str(tmp_path)), definition_of(query), str(tmp_path)
        )


def test_detects_heavy_hitters_when_cardinality_exceeds_capacity(spark, tmp_path):
    topic = ManualFileTopic(spark, tmp_path, schemas.READINGS_SCHEMA, start_at="latest")
    heavy_hitters = device_watch.heavy_hitter_table(spark, f"{tmp_path}/days")
    topic.send([make_reading(0, 0, "backlog")])
    topic.run(device_watch.start_heavy_device_watch, heavy_hitters)

    counts = {"flood": 12_000, "just heavy": 400, "just light": 199}
    devices = [
        *Counter(counts).elements(),
        *map(str, range(40_000 - sum(counts.values()))),
    ]
    Random(7).shuffle(devices)
    for batch in (devices[:20_000], devices[20_000:]):
        topic.send([make_reading(0, 1, device) for device in batch])
        topic.run(device_watch.start_heavy_device_watch, heavy_hitters)
    (daily_summary,) = heavy_hitters.read().collect()
    assert daily_summary.day_total == 40_000
    assert dict(daily_summary.devices) == pytest.approx(
        {"flood": 12_000, "just heavy": 400}, abs=200
    )


def test_heavy_hitters_count_out_of_order_days(spark, tmp_path):
    topic = ManualFileTopic(spark, tmp_path, schemas.READINGS_SCHEMA)
    heavy_hitters = device_watch.heavy_hitter_table(spark, f"{tmp_path}/days")
    for day, count in ((0, 1), (9, 2), (5, 3), (0, 100)):
        topic.send([make_reading(0, day * 24 * 60)] * count)
        topic.run(device_watch.start_heavy_device_watch, heavy_hitters)
    assert [
        total
        for _, total in collect_sorted_rows(heavy_hitters.read(), "day", "day_total")
    ] == [101, 3, 2]


def test_heavy_hitters_match_exact_counts_on_archived_readings(spark, small_dir):
    readings = collect_sorted_rows(
        Dataset(spark, small_dir).readings(), "received_at", "device_id"
    )
    counts = Counter(
        (ts.date(), device) for ts, device in readings if device is not None
    )
    daily_totals = Counter(day for day, _ in counts.elements())
    assert collect_sorted_rows(
        device_watch.stream_heavy_devices(spark, small_dir)
    ) == sorted(
        (day, device, count, daily_totals[day])
        for (day, device), count in counts.items()
        if count >= device_watch.HEAVY_HITTER_MIN_SHARE * daily_totals[day]
    )


def test_parses_kafka_url_into_source_options():
    # The broker names are placeholders; no connection is made.
    topic = KafkaTopic.at("kafka://one:9092,two:9092/events")
    assert topic.source_options("p95", "latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
        "groupIdPrefix": "p95",
    }
    ssl_topic = KafkaTopic.at(
        "kafka://one:9092/events?security.protocol=SSL", group_id="fleet"
    )
    assert ssl_topic.source_options("p95", "earliest") == {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.security.protocol": "SSL",
        "kafka.group.id": "fleet",
        "subscribe": "events",
        "startingOffsets": "earliest",
    }
    with pytest.raises(ValueError):
        KafkaTopic.at("kafka://no-topic")


def test_converts_kafka_records_to_messages_with_unique_ids(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = [
        (b"a", b"{}", 0, 1, at(0)),
        (None, b"\xff", 1, 0, at(0)),
        (b"", None, 1, 1, at(0)),
    ]
    messages = kafka_records_to_messages(create_df(spark, records, schema))
    assert messages.dtypes == create_df(spark, [], schemas.MESSAGES_SCHEMA).dtypes
    assert collect_sorted_rows(messages, "message_id", "message_key", "payload") == [
        (1, None, "\ufffd"),
        (65536, "a", "{}"),
        (65537, "", None),
    ]
