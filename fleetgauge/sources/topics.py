"""Topics for streaming jobs, backed by a directory of incoming files or by Kafka.

Each micro-batch reads all available data. Files and partitions are written in parallel, so rate
limiting either could deliver later rows first and advance the event clock, causing earlier rows to
be treated as expired.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import ClassVar
from urllib.parse import parse_qsl

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.sources.tables import conform_to_schema

_PARTITION_BITS = 16


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a directory into which complete files are moved in arrival order.

    ``format`` is a Spark file format, or ``lines`` for files with one raw payload per line.
    """

    path: str
    schema: str = schemas.MESSAGES_SCHEMA
    format: str = "parquet"

    def stream(
        self, spark: SparkSession, consumer_name: str, start_at: str
    ) -> DataFrame:
        return self._load(spark, F.lit(True))

    def skipping_backlog(self, spark: SparkSession) -> DataFrame:
        """Return an empty stream that marks existing files as processed without opening them."""
        return self._load(spark, F.col("_metadata.file_size") < 0)

    def _load(self, spark: SparkSession, file_filter: Column) -> DataFrame:
        reader = spark.readStream.option("recursiveFileLookup", True)
        if self.format == "lines":
            return _lines_to_messages(reader.text(self.path).where(file_filter))
        return reader.load(self.path, self.format, self.schema).where(file_filter)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of JSON events. Requires the ``spark-sql-kafka`` package on the classpath.

    ``client`` holds Kafka client options, such as ``group.id`` or ``security.protocol``.
    """

    servers: str
    name: str
    client: Mapping[str, str] = field(default_factory=dict)

    SCHEME: ClassVar[str] = "kafka://"
    PROVIDER: ClassVar[str] = "kafka"

    @classmethod
    def at(cls, url: str, group_id: str | None = None) -> KafkaTopic:
        """Parse a ``kafka://host:port,host:port/name`` URL with an optional ``?option=value``."""
        location, _, query_string = url.removeprefix(cls.SCHEME).partition("?")
        servers, _, name = location.partition("/")
        if not (url.startswith(cls.SCHEME) and servers and name):
            raise ValueError(f"expected {cls.SCHEME}servers/topic, got {location!r}")
        group_options = {"group.id": group_id} if group_id else {}
        return cls(servers, name, dict(parse_qsl(query_string)) | group_options)

    def source_options(self, consumer_name: str, start_at: str) -> dict[str, str]:
        """Return the options for the Kafka streaming source.

        If ``group.id`` is not set, Spark generates one prefixed with ``consumer_name``.
        """
        group_options = (
            {} if "group.id" in self.client else {"groupIdPrefix": consumer_name}
        )
        return (
            self._connection()
            | {"subscribe": self.name, "startingOffsets": start_at}
            | group_options
        )

    def stream(
        self, spark: SparkSession, consumer_name: str, start_at: str
    ) -> DataFrame:
        # Split a hot device's partition across tasks in proportion to its share of the traffic.
        reader = spark.readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        options = self.source_options(consumer_name, start_at)
        return kafka_records_to_messages(reader.load(format=self.PROVIDER, **options))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained in the topic."""
        options = self._connection() | {"subscribe": self.name}
        return kafka_records_to_messages(
            spark.read.load(format=self.PROVIDER, **options)
        )

    def send(self, records: DataFrame) -> None:
        """Publish rows of ``key`` and ``value`` with at-least-once delivery."""
        options = self._connection() | {"topic": self.name}
        records.write.save(format=self.PROVIDER, mode="append", **options)

    def _connection(self) -> dict[str, str]:
        options = {**self.client, "bootstrap.servers": self.servers}
        return {f"kafka.{name}": value for name, value in options.items()}


@dataclass(frozen=True)
class LetterTopic:
    """A Kafka dead-letter queue, keyed by ``letter_id`` so that redeliveries can be detected."""

    spark: SparkSession
    topic: KafkaTopic

    def append(self, dead_letters: DataFrame, batch_label: str) -> None:
        self.topic.send(
            dead_letters.selectExpr("string(letter_id) AS key", "payload AS value")
        )

    def read(self) -> DataFrame:
        """Read all dead letters, deriving the ID from offset and partition if no key is usable."""
        letter_id = F.coalesce(F.col("message_key").try_cast("long"), "message_id")
        dead_letters = self.topic.read(self.spark).withColumn("letter_id", letter_id)
        return conform_to_schema(dead_letters, schemas.DEAD_LETTERS_SCHEMA)


Topic = FileTopic | KafkaTopic


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving the ID from offset and partition."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("received_at"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("message_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def _lines_to_messages(lines: DataFrame) -> DataFrame:
    """Convert lines to messages in file order, using the file's modification time as arrival time.

    A file's IDs start at a 63-bit hash of its path. Each task numbers lines from the byte offset of
    its split. IDs cannot collide with the next split's, because a line takes more than one byte.
    """

    def assign_message_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        line_counts: Counter[int] = Counter()
        for batch in batches:
            base_ids = batch.to_pandas()
            yield pa.array(
                base_ids
                + base_ids.map(line_counts)
                + base_ids.groupby(base_ids).cumcount()
            )
            line_counts.update(base_ids.value_counts().to_dict())

    metadata = F.col("_metadata")
    base_id = (
        F.shiftright(F.xxhash64(metadata["file_path"]), 1)
        + metadata["file_block_start"]
    )
    return lines.where(F.col("value") != "").select(
        F.arrow_udf(assign_message_ids, "bigint")
        .asNondeterministic()(base_id)
        .alias("message_id"),
        F.lit(0).alias("topic_partition"),
        metadata["file_modification_time"].alias("received_at"),
        F.lit(None).cast("string").alias("message_key"),
        F.make_valid_utf8("value").alias("payload"),
    )
