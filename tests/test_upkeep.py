"""Tests that batch maintenance jobs make only the expected table changes and are idempotent."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.decoding import decode_valid_events
from fleetgauge.operators.writes import net_writes
from fleetgauge.plans.lateness.outcomes import classify_reading_lateness
from fleetgauge.plans.percentiles.digests import DigestStore
from fleetgauge.plans.upkeep import corrections, layouts, retention, upserts
from fleetgauge.schemas import EVENT_COLUMNS, METRIC_COLUMNS, METRIC_KEY, METRICS_SCHEMA
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import ServingTables
from fleetgauge.sources.workspace import write_table
from tests.support import at, create_df, collect_sorted_rows

KEY = list(METRIC_KEY)


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def assert_same_rows(left, right):
    right = right.select(left.columns)
    assert not left.isEmpty()
    assert left.exceptAll(right).union(right.exceptAll(left)).collect() == []


def test_reconcile_timestamps_only_changed_rows_and_is_idempotent(data):
    tables = data.working_copies()
    started_at = datetime.now(UTC)
    report = corrections.reconcile(data.dead_letters(), data.readings(), tables)
    changed_df = report.filter("change_type != 'keep'").select(*KEY, "percentile95")
    originals = {tables.by_device: data.by_device(), tables.by_window: data.by_window()}
    for table, before_df in originals.items():
        after_df = table.read().select(*METRIC_COLUMNS)
        assert_same_rows(
            before_df.join(report, KEY, "anti"), after_df.join(report, KEY, "anti")
        )
        assert_same_rows(
            report.select(changed_df.columns), after_df.join(report, KEY, "semi")
        )
    assert_same_rows(
        changed_df, tables.by_device.read().filter(F.col("last_updated") > started_at)
    )

    first_run = [
        write_table(table.read()) for table in (tables.by_device, tables.by_window)
    ]
    report = corrections.reconcile(data.dead_letters(), data.readings(), tables)
    assert {row.change_type for row in report.collect()} == {"keep"}
    assert_same_rows(first_run[0], tables.by_device.read())
    assert_same_rows(first_run[1], tables.by_window.read())


def test_reconcile_rerun_completes_partial_write(data, monkeypatch):
    tables = data.working_copies()
    with monkeypatch.context() as patch:
        patch.setattr(tables.by_window, "upsert", lambda changes: None)
        corrections.reconcile(data.dead_letters(), data.readings(), tables)
    report = corrections.reconcile(data.dead_letters(), data.readings(), tables)
    stored_df = tables.by_window.read().join(report, KEY, "semi")
    assert_same_rows(report.select(*KEY, "percentile95"), stored_df)


def test_backfill_rerun_creates_no_duplicate_keys(spark, data, tmp_path):
    tables = data.working_copies()
    quarantine = corrections.reading_quarantine_table(spark, f"{tmp_path}/quarantine")
    corrections.backfill(data.readings(), tables, quarantine)
    first_run = write_table(tables.by_device.read().drop("last_updated"))
    corrections.backfill(data.readings(), tables, quarantine)

    assert_same_rows(first_run, tables.by_device.read())
    is_recomputed = "sample_count IS NOT NULL"
    assert_same_rows(
        *[t.read().filter(is_recomputed) for t in (tables.by_device, tables.by_window)]
    )
    assert_same_rows(
        data.readings().exceptAll(data.valid_readings()), quarantine.read()
    )


def test_write_log_replay_is_idempotent(data):
    table = data.working_copies().by_device
    table.upsert(net_writes(data.writes()))
    first_run = write_table(table.read())
    table.upsert(net_writes(data.writes()))
    assert_same_rows(first_run, table.read())


def test_repair_converges_in_one_run(data):
    tables = data.working_copies()
    assert not layouts.repair(tables).filter("fix_by_device OR fix_by_window").isEmpty()
    assert layouts.repair(tables).filter("fix_by_device OR fix_by_window").isEmpty()


@pytest.mark.parametrize(
    "job", [layouts.rebuild_window_layout, upserts.metrics_change_feed]
)
def test_rerun_into_same_output_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run = write_table(job(spark, odd_dir, output=f"{tmp_path}/out"))
    assert_same_rows(first_run, job(spark, odd_dir, output=f"{tmp_path}/out"))


def test_retention_does_not_lose_or_duplicate_summaries(
    spark, data, tmp_path, monkeypatch
):
    table = data.working_copies().by_device
    history = retention.hourly_history(spark, f"{tmp_path}/history")
    with monkeypatch.context() as patch:
        patch.setattr(table, "drop_before", lambda cutoff, version: None)
        retention.expire(table, history)
    summaries = write_table(history.read())

    retention.expire(table, history)
    table.upsert(data.by_device().orderBy(*KEY[::-1]).limit(1))
    retention.expire(table, history)
    assert_same_rows(summaries, history.read())
    summarised_count = summaries.agg(F.sum("window_count")).first()[0]
    assert summarised_count + table.read().count() == data.by_device().count()


def test_late_windows_merge_into_summary_of_expired_hour(spark, tmp_path):
    table = ServingTables.at(spark, str(tmp_path)).by_device
    history = retention.hourly_history(spark, f"{tmp_path}/history")

    def upsert_metrics(minutes, value):
        table.upsert(
            create_df(
                spark,
                [("a", None, at(n), value, None) for n in minutes],
                METRICS_SCHEMA,
            )
        )

    upsert_metrics([3 * 24 * 60], 1.0)
    retained_layers = table.versions().layers()
    for minutes, value in (
        (range(10), 99.0),
        (range(10, 40), 5.0),
        *[(range(40, 45), 100.0)] * 2,
    ):
        upsert_metrics(minutes, value)
        retention.expire(table, history)
    mean = pytest.approx((10 * 99 + 30 * 5 + 5 * 100) / 45)
    assert [row[:7] for row in collect_sorted_rows(history.read())] == [
        ("a", at(0), 45, 45, 5.0, mean, 100.0)
    ]
    assert table.read().count() == 1
    assert all(
        table.versions().layers()[partition] == paths
        for partition, paths in retained_layers.items()
    )


def test_late_events_merge_into_digest_once_despite_redelivery(spark, data):
    late_events = write_table(decode_valid_events(data.dead_letters()))
    bulk_store = DigestStore(spark)
    incremental_store = DigestStore(spark)
    for store, batches in (
        (bulk_store, [late_events]),
        (incremental_store, [late_events.limit(9), late_events] * 2),
    ):
        store.build(data.valid_readings())
        for batch in batches:
            store.add_late(batch)
    bulk_store.build(data.valid_readings())
    assert_same_rows(bulk_store.corrections(), incremental_store.corrections())
    assert_same_rows(
        bulk_store.percentiles({"p10": 0.1}),
        incremental_store.percentiles({"p10": 0.1}),
    )


def test_too_late_readings_are_written_as_dead_letters(spark, data, tmp_path):
    outcomes = classify_reading_lateness(spark, data.folder, f"{tmp_path}/letters")
    too_late_df = data.readings().join(
        outcomes.filter("too_late"), "reading_id", "semi"
    )
    dead_letters = decode_valid_events(
        spark.read.text(f"{tmp_path}/letters").toDF("payload")
    )
    assert_same_rows(dead_letters.select(*EVENT_COLUMNS), too_late_df)
