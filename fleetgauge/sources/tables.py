"""Output tables on plain Parquet with atomic, idempotent writes.

Files are never overwritten. Each write adds one directory, so a failed job leaves the table
unchanged and a running query keeps reading the snapshot it started with.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.rows import last_non_null
from fleetgauge.functions.times import utc_date, utc_hour_of_day
from fleetgauge.sources import files
from fleetgauge.sources.versions import (
    CHANGES,
    COMPACTED,
    TRIMMED_MARKER,
    WHOLE,
    VersionListing,
)
from fleetgauge.sources.workspace import AtomicPublisher

COMPACT_FROM_VERSIONS = 16


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(1).select().limit(0), schema)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with nulls."""
    return df.to(StructType.fromDDL(schema))


@dataclass(frozen=True)
class Folders:
    """A table's partitioning: a partition column derived from the ``time`` column of its key."""

    name: str
    data_type: str
    value: Callable[[], Column]
    time: str | None = None
    time_format: str = ""

    @classmethod
    def single(cls) -> Folders:
        return cls("folder", "int", lambda: F.lit(0))

    @classmethod
    def by_date(cls, name: str, time: str) -> Folders:
        return cls(
            name, "date", lambda: utc_date(F.unix_millis(time)), time, "%Y-%m-%d"
        )

    @classmethod
    def by_hour(cls, name: str, time: str) -> Folders:
        def format_hour() -> Column:
            epoch_ms = F.unix_millis(time)
            hour = F.lpad(utc_hour_of_day(epoch_ms).cast("string"), 2, "0")
            return F.concat_ws("T", utc_date(epoch_ms).cast("string"), hour)

        return cls(name, "string", format_hour, time, "%Y-%m-%dT%H")

    def holding(self, timestamp: datetime) -> str:
        """Return the name of the partition directory containing ``timestamp``."""
        return f"{self.name}={timestamp.astimezone(UTC):{self.time_format}}"


class Table(ABC):
    """Read interface for lookups. Time-partitioned implementations can prune partitions."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    def read_around(self, timestamp: datetime) -> DataFrame:
        """Read a superset of the rows at ``timestamp``."""
        return self.read()

    def newest_first(self) -> list[Callable[[], DataFrame]]:
        """Return readers for successively older time ranges that together cover the table."""
        return [self.read]

    def read_newest(self) -> DataFrame:
        """Read a superset of the rows at the latest timestamp."""
        return self.newest_first()[0]()


@dataclass(frozen=True)
class ExternalParquetTable(Table):
    """A plain Parquet table written by an external system."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        return conform_to_schema(
            self.spark.read.schema(self.schema).parquet(self.path), self.schema
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key and files sorted by key for data skipping.

    An upsert writes only its own rows, as a new version, and reads take the latest non-null value
    of each field. Partitions are compacted before too many versions accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        folders: Folders,
        descending: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.folders = folders
        self._identity = (folders.name, *key)
        self._descending = descending
        self._publisher = AtomicPublisher(spark, path)

    def versions(self) -> VersionListing:
        return VersionListing(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.versions().paths)

    def create_if_absent(self) -> None:
        if not self.exists():
            files.make_directory(
                self.spark, f"{self.path}/{self._next_version()}/{WHOLE}"
            )

    def read(self) -> DataFrame:
        """Read all rows, with the partition column last. Filters on the key are pushed down."""
        return self._read(self.versions().layers().values())

    def read_around(self, timestamp: datetime) -> DataFrame:
        """Read the partition containing ``timestamp`` without opening any other files."""
        return self._read(
            [self.versions().layers().get(self.folders.holding(timestamp), [])]
        )

    def read_before(self, cutoff: datetime) -> DataFrame:
        """Read the rows before ``cutoff``, pruning later partitions."""
        paths_by_partition = self.versions().layers()
        cutoff_partition = self.folders.holding(cutoff)
        df = self._read(
            paths
            for partition, paths in paths_by_partition.items()
            if partition <= cutoff_partition
        )
        return df.filter(F.col(self.folders.time) < F.lit(cutoff))

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read the partitions that the given keys belong to."""
        partition_rows = keys.select(self.folders.value()).distinct().collect()
        return self.read().filter(
            F.col(self.folders.name).isin([row[0] for row in partition_rows])
        )

    def newest_first(self) -> list[Callable[[], DataFrame]]:
        """Return readers for the latest partition, the two before it, the next four, and so on."""
        partition_paths = [
            paths for _, paths in sorted(self.versions().layers().items(), reverse=True)
        ]
        batch_sizes = [2**n for n in range(max(len(partition_paths), 1).bit_length())]
        return [
            partial(self._read, partition_paths[size - 1 : 2 * size - 1])
            for size in batch_sizes
        ]

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._rewrite(self._spread(self._in_folders(df)), WHOLE, self._next_version())

    def drop_before(self, cutoff: datetime, version: str) -> None:
        """Drop the rows before ``cutoff``, rewriting only the partition that contains it.

        ``version`` is the next version the caller observed. The write fails if a concurrent job
        has already committed that version.
        """
        retained_df = self.read_around(cutoff).filter(
            F.col(self.folders.time) >= F.lit(cutoff)
        )
        self._rewrite(
            self._spread(retained_df),
            TRIMMED_MARKER,
            version,
            self.folders.holding(cutoff),
        )

    def upsert(self, changes: DataFrame) -> None:
        """Upsert one row per key. Null or missing fields keep their stored values."""
        self._add(self._in_folders(changes))

    def upsert_in_bulk(self, changes: DataFrame) -> None:
        """Like :meth:`upsert`, but shuffle first so that the new files have disjoint key ranges."""
        self._add(self._spread(self._in_folders(changes)))

    def compact(self, min_versions: int = 1) -> None:
        """Rewrite upserted partitions so reads need no shuffle and file key ranges don't overlap."""
        versions = self.versions()
        if paths := versions.changed(min_versions):
            merged_df = self._fold(self._spread(self._scan(paths)))
            self._rewrite(merged_df, COMPACTED, versions.next_name)

    def _add(self, changes: DataFrame) -> None:
        with self._publisher.draft(self._next_version) as staging_path:
            self._write(changes, f"{staging_path}/{CHANGES}")
        # If compaction conflicts with a concurrent write, a later upsert retries it.
        with suppress(FileExistsError):
            self.compact(COMPACT_FROM_VERSIONS)

    def _read(self, partition_paths: Iterable[list[str]]) -> DataFrame:
        single_version_paths, multi_version_paths = [], []
        for paths in partition_paths:
            (single_version_paths if len(paths) == 1 else multi_version_paths).extend(
                paths
            )
        df = self._scan(single_version_paths).drop("version")
        return (
            df.unionByName(self._fold(self._scan(multi_version_paths)))
            if multi_version_paths
            else df
        )

    def _next_version(self) -> str:
        versions = self.versions()
        if not versions.paths and files.list_child_names(self.spark, self.path):
            raise ValueError(
                f"{self.path} holds other files, which a new table would hide"
            )
        return versions.next_name

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, version bigint, {self.folders.name} {self.folders.data_type}"
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).drop("kind")

    def _fold(self, versioned_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in versioned_df.columns if name not in self._identity
        ]
        latest_values = [
            last_non_null(F.col(name), F.col("version")).alias(name)
            for name in value_columns
        ]
        return versioned_df.groupBy(*self._identity).agg(*latest_values).drop("version")

    def _in_folders(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema).withColumn(
            self.folders.name, self.folders.value()
        )

    def _order(self) -> list[Column]:
        return [
            (F.desc if name in self._descending else F.asc)(name)
            for name in self._identity
        ]

    def _spread(self, df: DataFrame) -> DataFrame:
        """Balance skewed partitions, colocate equal keys and order files in one range shuffle."""
        return df.repartitionByRange(*self._order())

    def _write(self, df: DataFrame, path: str) -> None:
        df.sortWithinPartitions(*self._order()).write.partitionBy(
            self.folders.name
        ).parquet(path)

    def _rewrite(
        self, df: DataFrame, kind: str, version: str, folder: str = ""
    ) -> None:
        """Commit ``df`` as a new version and remove the files that were already obsolete.

        Files superseded by this rewrite are kept until the next one, for in-flight queries. The
        partition directory ``folder`` is created even if it has no rows.
        """
        obsolete_paths = self.versions().obsolete()
        with self._publisher.draft(version) as staging_path:
            self._write(df, f"{staging_path}/{kind}")
            files.make_directory(self.spark, f"{staging_path}/{kind}/{folder}")
        for path in obsolete_paths:
            self._publisher.withdraw(path)


@dataclass(frozen=True)
class BatchLog:
    """An append-only table that stores each micro-batch exactly once, even if it is retried."""

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"
    folders: Sequence[str] = ()

    def holds(self, batch_label: str) -> bool:
        return files.exists(self.spark, f"{self.path}/batch={batch_label}")

    def append(self, df: DataFrame, batch_label: str) -> None:
        if not self.holds(batch_label):
            with AtomicPublisher(self.spark, self.path).draft(
                f"batch={batch_label}"
            ) as staging_path:
                conform_to_schema(df, self.schema).write.partitionBy(
                    *self.folders
                ).save(staging_path, self.format)

    def read(self, batch_label: str | None = None) -> DataFrame:
        """Read all rows, or only those of the given batch."""
        path = f"{self.path}/batch={batch_label}" if batch_label else self.path
        if not files.exists(self.spark, path):
            return create_empty_df(self.spark, self.schema)
        return conform_to_schema(
            self.spark.read.load(path, self.format, self.schema), self.schema
        )
