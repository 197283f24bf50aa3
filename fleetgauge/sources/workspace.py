"""Manage working directories on shared storage, so that data survives executor loss.

This is the only module that deletes anything, and it only deletes directories that it created
in the same run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_Result = TypeVar("_Result")
_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetgauge-"))
    return sc.getCheckpointDir()


def generate_unique_path(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    return f"{(parent or get_shared_dir(spark)).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back, which also truncates the lineage.

    Without a path, the table is written to the shared directory and deleted when the enclosing
    :func:`scratch_scope`, if any, exits. Fails if the path already exists.
    """
    spark = rows.sparkSession
    path = path or generate_unique_path(spark, "table", _scratch_dir.get())
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a path from :func:`generate_unique_path` and delete anything left there on exit."""
    path = generate_unique_path(spark, label, parent)
    try:
        yield path
    finally:
        _delete_directory(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Open a scope in which tables written without an explicit path are deleted on exit.

    Yields a path for output that must outlive the scope.
    """
    output_path = generate_unique_path(spark, "table", _scratch_dir.get())
    with temporary_folder(spark, "scratch") as temp_dir:
        token = _scratch_dir.set(temp_dir)
        try:
            yield output_path
        finally:
            _scratch_dir.reset(token)


class AtomicPublisher:
    """Publishes directories under a parent atomically, so readers never see partial output."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark, self._parent = spark, parent
        self._published: set[str] = set()

    @contextmanager
    def draft(self, name: str | Callable[[], str]) -> Iterator[str]:
        """Yield a hidden staging path. On success, rename it to ``name`` if it was written to."""
        with temporary_folder(self._spark, "_draft", self._parent) as staging_dir:
            yield staging_dir
            if files.exists(self._spark, staging_dir):
                path = f"{self._parent}/{name if isinstance(name, str) else name()}"
                files.rename_directory(self._spark, staging_dir, path)
                self._published.add(path)

    def withdraw(self, path: str) -> None:
        """Delete a directory published by this instance. Any other path is ignored."""
        if path in self._published:
            _delete_directory(self._spark, path)
            self._published.remove(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily materialize rows on shared storage, so every reader sees identical values."""
    with temporary_folder(rows.sparkSession, "staged") as staging_dir:
        yield write_table(rows, staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows until exit. They must be deterministic, as executor loss causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], _Result]
) -> list[_Result]:
    """Run independent Spark actions concurrently. All finish before the first failure is raised."""
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def _delete_directory(spark: SparkSession, owned_dir: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, owned_dir)
    file_system.delete(hadoop_path, True)
