"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_child_names(
    spark: SparkSession, path: str, pattern: str = "[!_.]*"
) -> list[str]:
    """Return the sorted names of matching entries, or an empty list if the directory is missing.

    The default pattern excludes the hidden files that Spark ignores.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path, glob_filter)
    )


def rename_directory(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. If two callers race for the same target, one gets ``FileExistsError``."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    target_path = resolve_hadoop_path(spark, target)[1]
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
    # If the target was created after the existence check, Hadoop has moved the source inside it.
    nested_path = resolve_hadoop_path(spark, f"{target}/{source_path.getName()}")[1]
    if file_system.exists(nested_path):
        file_system.rename(nested_path, source_path)
        raise FileExistsError(target)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file without running a Spark job."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
