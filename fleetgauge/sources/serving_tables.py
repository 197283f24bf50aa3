"""The two serving tables, which store the same results keyed by device and by window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.sources.cassandra import CassandraTable
from fleetgauge.sources.tables import Folders, KeyedTable, conform_to_schema
from fleetgauge.sources.workspace import generate_unique_path, run_concurrently, staged

SERVING_SCHEMA = f"{schemas.METRICS_SCHEMA}, sample_count bigint"
DAILY_PARTITIONING = Folders.by_date("window_date", "window_end")
HOURLY_PARTITIONING = Folders.by_hour("window_hour", "window_end")

_TABLE_KEYS = {
    "metrics_by_device": ("device_id", "window_end"),
    "metrics_by_window": ("window_end", "device_id"),
}


@dataclass(frozen=True)
class ServingTables:
    """The serving tables, sorted newest first per device and by descending device ID per window."""

    by_device: KeyedTable | CassandraTable
    by_window: KeyedTable | CassandraTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str | None = None,
        folders: Folders = DAILY_PARTITIONING,
    ) -> ServingTables:
        """Return the tables under ``root``, or under a new shared directory.

        ``folders`` sets the partitioning of new tables; existing tables keep their own. Hourly
        partitions suit a streaming job, which repeatedly compacts the latest partition.
        """
        root = root or generate_unique_path(spark, "serving")

        def open_table(name: str, key: tuple[str, str]) -> KeyedTable:
            def with_partitioning(partition_spec: Folders) -> KeyedTable:
                return KeyedTable(
                    spark,
                    f"{root}/{name}.parquet",
                    SERVING_SCHEMA,
                    key,
                    partition_spec,
                    key[1:],
                )

            partition_columns = {
                directory.partition("=")[0]
                for directory in with_partitioning(folders).versions().layers()
            }
            return with_partitioning(
                next(
                    (
                        spec
                        for spec in (DAILY_PARTITIONING, HOURLY_PARTITIONING)
                        if spec.name in partition_columns
                    ),
                    folders,
                )
            )

        return cls(*[open_table(name, key) for name, key in _TABLE_KEYS.items()])

    @classmethod
    def in_cassandra(cls, spark: SparkSession, keyspace: str) -> ServingTables:
        """Return the tables in an existing ``catalog.keyspace``."""
        keys_by_table = {f"{keyspace}.{name}": key for name, key in _TABLE_KEYS.items()}
        return cls(
            *[
                CassandraTable(spark, name, SERVING_SCHEMA, key)
                for name, key in keys_by_table.items()
            ]
        )

    def create_if_absent(self) -> None:
        self.by_device.create_if_absent()
        self.by_window.create_if_absent()

    def upsert(self, changes: DataFrame) -> None:
        """Upsert one row per key into both tables. Null fields never overwrite stored values.

        ``changes`` is evaluated separately for each table, so it must be deterministic.
        """
        run_concurrently(
            changes.sparkSession,
            lambda: self.by_device.upsert(changes),
            lambda: self.by_window.upsert(changes),
        )

    def publish(self, results: DataFrame) -> None:
        """Add the processing time to the results, materialize them once and bulk upsert them."""
        timestamped_df = results.withColumn("last_updated", F.current_timestamp())
        with staged(conform_to_schema(timestamped_df, SERVING_SCHEMA)) as changes:
            run_concurrently(
                changes.sparkSession,
                lambda: self.by_device.upsert_in_bulk(changes),
                lambda: self.by_window.upsert_in_bulk(changes),
            )
