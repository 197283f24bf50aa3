"""Materialized tables maintained incrementally from the metric write stream.

All three jobs are idempotent upserts and need no state beyond their tables: reapplying a batch,
fully or partially, produces the same rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import schemas
from fleetgauge.functions.rows import coalesce_structs
from fleetgauge.operators.ranking import TOP_SIZE, top_n_per_window
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.operators.writes import net_writes
from fleetgauge.plans.serving.lookups import get_latest_per_device
from fleetgauge.plans.serving.top_lists import top_index
from fleetgauge.schemas import METRIC_COLUMNS
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import ServingTables
from fleetgauge.sources.tables import Folders, KeyedTable
from fleetgauge.sources.workspace import generate_unique_path, run_concurrently, staged
from fleetgauge.streaming.consumer import MicroBatch, Consumer
from fleetgauge.streaming.replay import replay


class LatestTable:
    """The latest result per device, stored as one struct so that a newer result fully replaces it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"device_id string, result struct<{schemas.METRICS_SCHEMA}>"
        self.table = KeyedTable(spark, path, schema, ["device_id"], Folders.single())

    def read(self) -> DataFrame:
        return self.table.read().select(
            "device_id", *[f"result.{name}" for name in METRIC_COLUMNS[1:]]
        )

    def fill(self, metrics: DataFrame) -> None:
        """Overwrite the table with the latest window for each device."""
        self.table.replace(self._newest(metrics, "result"))

    def apply(self, writes: DataFrame) -> None:
        """Upsert only the devices whose latest result is changed by ``writes``."""
        new, old = F.col("written"), F.col("result")
        merged = (
            F.when(
                new["window_end"] == old["window_end"],
                coalesce_structs(new, old, METRIC_COLUMNS),
            )
            .when(new["window_end"] < old["window_end"], old)
            .otherwise(new)
        )
        device_ids = broadcast_if_small(writes.select("device_id").distinct())
        stored = self.table.read().join(device_ids, "device_id", "left_semi")
        joined = self._newest(net_writes(writes), "written").join(
            stored, "device_id", "left"
        )
        self.table.upsert(
            joined.filter(~merged.eqNullSafe(old)).withColumn("result", merged)
        )

    @staticmethod
    def _newest(metrics: DataFrame, output_col: str) -> DataFrame:
        return get_latest_per_device(metrics).select(
            "device_id", F.struct(*METRIC_COLUMNS).alias(output_col)
        )


def start_serving_sink(consumer: Consumer, tables: ServingTables) -> StreamingQuery:
    """Upsert every write into both serving tables. Null fields do not overwrite stored values."""

    def process_batch(writes: DataFrame, _: MicroBatch) -> None:
        with staged(net_writes(writes)) as changes:
            tables.upsert(changes)

    tables.create_if_absent()
    return consumer.run(process_batch)


def start_top_index(
    consumer: Consumer, by_window: KeyedTable, index: KeyedTable, n: int = TOP_SIZE
) -> StreamingQuery:
    """Upsert writes into the by-window table and recompute the top N for affected windows.

    Ranking from the table rather than the previous top N promotes the next device when one drops
    out. Values are never deleted, so a list never shrinks and upserting by rank fully replaces it.
    """

    def process_batch(writes: DataFrame, batch: MicroBatch) -> None:
        _, windows = run_concurrently(
            batch.spark,
            lambda: by_window.upsert(net_writes(writes)),
            lambda: broadcast_if_small(writes.select("window_end").distinct()),
        )
        affected_metrics = by_window.read_near(windows).join(
            windows, "window_end", "left_semi"
        )
        index.upsert(top_n_per_window(affected_metrics, n))

    if not index.exists():
        index.replace(top_n_per_window(by_window.read(), n))
    return consumer.run(process_batch)


def start_latest_by_device(
    consumer: Consumer, stored: DataFrame, latest: LatestTable
) -> StreamingQuery:
    """Maintain the latest window for each device, bootstrapping from the ``stored`` results."""
    if not latest.table.exists():
        latest.fill(stored)
    return consumer.run(lambda writes, _: latest.apply(writes))


def stream_upsert_both_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the write log into working copies of both serving tables and return their union."""
    dataset = Dataset(spark, data_dir)
    tables = dataset.working_copies()
    replay(dataset.writes(), "written_at", partial(start_serving_sink, tables=tables))
    by_device, by_window = (
        table.read().select(F.lit(layout).alias("layout"), *METRIC_COLUMNS)
        for layout, table in (
            ("by_device", tables.by_device),
            ("by_window", tables.by_window),
        )
    )
    return by_device.unionByName(by_window)


def stream_top_devices_index(
    spark: SparkSession, data_dir: str, n: int = TOP_SIZE
) -> DataFrame:
    """Build the top-N index from stored results, replay the write log and return the final index."""
    dataset = Dataset(spark, data_dir)
    by_window = ServingTables.at(spark).by_window
    index = top_index(spark)
    by_window.replace(dataset.by_window())
    job = partial(start_top_index, by_window=by_window, index=index, n=n)
    replay(dataset.writes(), "written_at", job)
    return index.read().drop(index.folders.name)


def stream_latest_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap from each device's latest stored row, replay the write log and return the table."""
    dataset = Dataset(spark, data_dir)
    latest = LatestTable(spark, generate_unique_path(spark, "latest"))
    job = partial(start_latest_by_device, stored=dataset.by_device(), latest=latest)
    replay(dataset.writes(), "written_at", job)
    return latest.read()
