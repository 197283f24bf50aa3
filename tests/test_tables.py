"""Tests that tables handle retried, failed and concurrent writes and only modify files they own."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.plans.serving.lookups import device_latest_lookup, metrics_at_window_end
from fleetgauge.plans.serving.top_lists import top_devices_latest_window
from fleetgauge.sources import tables
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import (
    DAILY_PARTITIONING,
    HOURLY_PARTITIONING,
    ServingTables,
)
from fleetgauge.sources.tables import BatchLog
from fleetgauge.sources.workspace import AtomicPublisher, get_shared_dir
from tests.support import at, create_df, collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def table(spark, tmp_path):
    return ServingTables.at(spark, str(tmp_path)).by_device


@pytest.fixture
def results(spark):
    def make_metrics_df(*rows):
        rows = [(device, at(minute), value) for device, minute, value in rows]
        return create_df(
            spark, rows, "device_id string, window_end timestamp, percentile95 double"
        )

    return make_metrics_df


def content(df):
    return collect_sorted_rows(df, "device_id", "window_end", "percentile95")


def test_upsert_inserts_updates_and_skips_null_values(table, results):
    table.replace(results(("a", 1, 1.0), ("b", 1, 2.0), ("a", MINUTES_PER_DAY, 3.0)))
    table.upsert(results(("a", 1, 4.0), ("b", 1, None), ("c", 1, None)))
    expected = [
        ("a", at(1), 4.0),
        ("a", at(MINUTES_PER_DAY), 3.0),
        ("b", at(1), 2.0),
        ("c", at(1), None),
    ]
    assert content(table.read()) == expected
    table.compact()
    assert content(table.read()) == expected
    assert table.versions().changed() == []
    assert [len(paths) for paths in table.versions().layers().values()] == [1, 1]


def test_upsert_writes_only_incoming_rows(table, results):
    table.replace(results(*[("a", minute, 1.0) for minute in range(50)]))
    table.upsert(results(("a", 1, 4.0)))
    written_files = Path(table.versions().paths[-1]).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in written_files) == 1


@pytest.mark.parametrize(
    "folders", [DAILY_PARTITIONING, HOURLY_PARTITIONING], ids=["daily", "hourly"]
)
def test_lookups_prune_partitions(spark, tmp_path, results, folders):
    serving_tables = ServingTables.at(spark, str(tmp_path), folders)
    serving_tables.create_if_absent()
    assert top_devices_latest_window(spark, str(tmp_path)).isEmpty()
    for value in (1.0, 2.0):
        serving_tables.upsert(results(("a", 1, 9.0), ("a", MINUTES_PER_DAY, value)))
    # Corrupt the older partition's files so a query fails if it reads them.
    for file in tmp_path.rglob("window_*=2024-01-01*/part-*"):
        file.write_text("not Parquet")
    for result in (
        top_devices_latest_window(spark, str(tmp_path)),
        device_latest_lookup(spark, str(tmp_path), "a"),
        metrics_at_window_end(spark, str(tmp_path), at(MINUTES_PER_DAY)),
    ):
        assert content(result) == [("a", at(MINUTES_PER_DAY), 2.0)]


def test_latest_lookup_finds_long_inactive_device(spark, tmp_path, table, results):
    inactive_rows = [("stopped", day * MINUTES_PER_DAY, float(day)) for day in range(3)]
    table.replace(
        results(
            *inactive_rows,
            *[("active", day * MINUTES_PER_DAY, 0.0) for day in range(9)],
        )
    )
    result = device_latest_lookup(spark, str(tmp_path), "stopped")
    assert content(result) == [("stopped", at(2 * MINUTES_PER_DAY), 2.0)]
    assert device_latest_lookup(spark, str(tmp_path), "unknown").isEmpty()


def test_upsert_compacts_only_partitions_at_version_threshold(
    table, results, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_FROM_VERSIONS", 3)
    table.upsert(results(*[("a", day * MINUTES_PER_DAY, 1.0) for day in range(5)]))
    for value in (2.0, 3.0):
        table.upsert(results(("a", 0, value)))
    compacted_dirs = Path(table.path).glob("*/kind=compacted/window_*")
    assert [path.name for path in compacted_dirs] == ["window_date=2024-01-01"]
    assert collect_sorted_rows(table.read(), "percentile95") == [(1.0,)] * 4 + [(3.0,)]


def test_bulk_upsert_writes_files_with_disjoint_key_ranges(
    spark, tmp_path, table, results
):
    rows = [
        (f"device-{n:03d}", day * MINUTES_PER_DAY, 1.0)
        for n in range(200)
        for day in range(2)
    ]
    ServingTables.at(spark, str(tmp_path)).publish(results(*rows).repartition(4))
    ids_by_file = {
        file: pq.read_table(file)["device_id"]
        for file in Path(table.path).rglob("part-*")
    }
    key_ranges = sorted(
        (file.parent, ids[0].as_py(), ids[-1].as_py())
        for file, ids in ids_by_file.items()
    )
    assert len(key_ranges) <= 4
    assert all(
        prev[0] != curr[0] or prev[2] < curr[1] for prev, curr in pairwise(key_ranges)
    )


def test_dropped_rows_stay_dropped_and_old_partitions_become_obsolete(table, results):
    minutes = [day * MINUTES_PER_DAY + hour * 60 for day in range(4) for hour in (1, 9)]
    table.replace(results(*[("a", minute, 1.0) for minute in minutes]))
    for minute in (2 * MINUTES_PER_DAY + 300, MINUTES_PER_DAY):
        table.drop_before(at(minute), table.versions().next_name)
    table.upsert(results(("b", 0, 1.0)))
    table.compact()
    expected = [
        (at(minute),)
        for minute in (
            0,
            2 * MINUTES_PER_DAY + 540,
            3 * MINUTES_PER_DAY + 60,
            3 * MINUTES_PER_DAY + 540,
        )
    ]
    assert collect_sorted_rows(table.read(), "window_end") == expected
    obsolete_paths = [
        path.removeprefix(table.path) for path in table.versions().obsolete()
    ]
    partition_paths = [
        f"/version=1/kind=whole/window_date=2024-01-0{day}" for day in (1, 2, 3)
    ]
    assert obsolete_paths == ["/version=4", *partition_paths]


def test_failed_write_leaves_table_unchanged(table, results):
    table.replace(results(("a", 1, 1.0)))
    failing_df = (
        results(("a", 1, 2.0))
        .repartition(2)
        .withColumn("sample_count", F.raise_error("x"))
    )
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            write(failing_df)
    assert content(table.read()) == [("a", at(1), 1.0)]
    assert [child.name for child in Path(table.path).iterdir()] == ["version=1"]


def test_query_keeps_snapshot_when_table_is_replaced(table, results):
    table.replace(results(("a", 1, 1.0)))
    snapshot_df = table.read()
    table.replace(results())
    assert content(snapshot_df) == [("a", at(1), 1.0)]
    assert content(table.read()) == []


def test_long_running_writer_compacts_and_deletes_only_its_own_versions(
    spark, tmp_path, table, results, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_FROM_VERSIONS", 3)
    ServingTables.at(spark, str(tmp_path)).by_device.upsert(
        results(("earlier run", 1, 0.0))
    )
    for value in range(9):
        table.upsert(results(("a", 1, float(value))))
    assert content(table.read()) == [("a", at(1), 8.0), ("earlier run", at(1), 0.0)]
    versions = table.versions()
    assert max(map(len, versions.layers().values())) < 3
    assert len(versions.paths) <= 6
    assert f"{table.path}/version=1" in versions.obsolete()


def test_compaction_does_not_lose_concurrent_upsert(
    spark, tmp_path, table, results, monkeypatch
):
    table.upsert(results(("a", 1, 1.0)))
    table.upsert(results(("a", 1, 2.0)))
    other_writer = ServingTables.at(spark, str(tmp_path)).by_device
    original_write = table._write

    def write_with_concurrent_upsert(df, path):
        other_writer.upsert(results(("a", 1, 3.0)))
        original_write(df, path)

    monkeypatch.setattr(table, "_write", write_with_concurrent_upsert)
    with pytest.raises(FileExistsError):
        table.compact()
    assert content(table.read()) == [("a", at(1), 3.0)]


def test_replace_rejects_directory_with_unmanaged_files(table, results):
    Path(table.path).mkdir()
    Path(table.path, "export.parquet").write_text("someone else's")
    with pytest.raises(ValueError, match="other files"):
        table.replace(results(("a", 1, 1.0)))
    assert [child.name for child in Path(table.path).iterdir()] == ["export.parquet"]


def test_publisher_does_not_delete_paths_it_does_not_own(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    AtomicPublisher(spark, str(tmp_path)).withdraw(f"{tmp_path}/theirs")
    assert (tmp_path / "theirs").exists()


def test_serving_table_files_are_sorted_in_query_order(spark, odd_dir):
    serving_tables = Dataset(spark, odd_dir).working_copies()
    for table, sort_order in (
        (
            serving_tables.by_device,
            [("device_id", "ascending"), ("window_end", "descending")],
        ),
        (
            serving_tables.by_window,
            [("window_end", "ascending"), ("device_id", "descending")],
        ),
    ):
        arrow_tables = [
            pq.ParquetFile(file).read() for file in Path(table.path).rglob("part-*")
        ]
        assert arrow_tables
        for keys in (
            arrow_table.select(schemas.METRIC_KEY) for arrow_table in arrow_tables
        ):
            assert keys.equals(keys.sort_by(sort_order))


def test_reopened_tables_keep_partitioning_and_load_as_dataset(
    spark, tmp_path, results
):
    ServingTables.at(spark, str(tmp_path), HOURLY_PARTITIONING).upsert(
        results(("a", 61, 1.0))
    )
    reopened = ServingTables.at(spark, str(tmp_path))
    reopened.upsert(results(("a", 61, 2.0)))
    assert list(reopened.by_window.versions().layers()) == ["window_hour=2024-01-01T01"]
    assert content(Dataset(spark, str(tmp_path)).by_window()) == [("a", at(61), 2.0)]


def test_database_table_declares_keys_and_accepts_upserts(spark, results):
    # Spark's built-in catalog and Parquet stand in for Cassandra, so only the statements are tested.
    table = replace(
        ServingTables.in_cassandra(spark, "default").by_device, provider="parquet"
    )
    for _ in range(2):
        table.create_if_absent()
    table.upsert(results(("a", 1, 1.0), ("a", 2, 2.0)))
    assert content(table.read_near(results(("a", 2, None)))) == [("a", at(2), 2.0)]
    ddl = spark.sql(f"SHOW CREATE TABLE {table.name}").first()[0]
    assert "PARTITIONED BY (device_id)" in ddl
    assert "'clustering_key' = 'window_end.desc'" in ddl


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_batch_log_append_is_idempotent(spark, tmp_path, file_format):
    log = BatchLog(spark, f"{tmp_path}/log", "id bigint", file_format)
    assert collect_sorted_rows(log.read()) == []
    for label, num_rows in (("first", 2), ("first", 2), ("second", 0), ("third", 1)):
        log.append(spark.range(num_rows), label)
    assert collect_sorted_rows(log.read()) == [(0,), (0,), (1,)]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_shared_dir(session) == "hdfs:///shared"
