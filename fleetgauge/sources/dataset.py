"""Readers for a directory of named Parquet tables, using the declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schemas
from fleetgauge.functions.validity import is_valid_event
from fleetgauge.sources.serving_tables import ServingTables
from fleetgauge.sources.tables import ExternalParquetTable, KeyedTable, Table
from fleetgauge.sources.workspace import run_concurrently


@dataclass(frozen=True)
class Dataset:
    """The tables at ``<folder>/<name>.parquet``, each a file or a directory of files.

    The two result tables may be plain Parquet or the :class:`ServingTables` that the jobs write.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def messages(self) -> DataFrame:
        """Read the raw messages from the input topic."""
        return self.table("device_messages", schemas.MESSAGES_SCHEMA)

    def readings(self) -> DataFrame:
        """Read the archive of decoded events, including invalid ones."""
        return self.table("device_readings", schemas.READINGS_SCHEMA)

    def valid_readings(self) -> DataFrame:
        """Read the valid events from the archive."""
        return self.readings().filter(is_valid_event())

    def dead_letters(self) -> DataFrame:
        """Read the events dead-lettered for arriving too late. Delivery is at least once."""
        return self.table("late_messages", schemas.DEAD_LETTERS_SCHEMA)

    def device_table(self) -> Table:
        """Return the result table keyed by device."""
        return self._or_export(ServingTables.at(self.spark, self.folder).by_device)

    def window_table(self) -> Table:
        """Return the result table keyed by window."""
        return self._or_export(ServingTables.at(self.spark, self.folder).by_window)

    def by_device(self) -> DataFrame:
        """Read all rows of the :meth:`device_table`."""
        return self.device_table().read().select(*schemas.METRIC_COLUMNS)

    def by_window(self) -> DataFrame:
        """Read all rows of the :meth:`window_table`."""
        return self.window_table().read().select(*schemas.METRIC_COLUMNS)

    def writes(self) -> DataFrame:
        """Read the log of pending upserts to the result tables."""
        return self.table("metric_writes", schemas.METRIC_WRITES_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the API request log."""
        return self.table("api_requests", schemas.REQUESTS_SCHEMA)

    def working_copies(self, root: str | None = None) -> ServingTables:
        """Create writable copies of the result tables, by default in a new shared directory."""
        tables = ServingTables.at(self.spark, root)
        run_concurrently(
            self.spark,
            lambda: tables.by_device.replace(self.by_device()),
            lambda: tables.by_window.replace(self.by_window()),
        )
        return tables

    def _or_export(self, table: KeyedTable) -> Table:
        return (
            table
            if table.exists()
            else ExternalParquetTable(self.spark, table.path, schemas.METRICS_SCHEMA)
        )
