"""Scale out the input topic by copying it into more partitions, preserving per-device order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.partitioning import producer_partition
from fleetgauge.operators.decoding import decode
from fleetgauge.operators.scans import with_row_number
from fleetgauge.schemas import MESSAGE_ORDER
from fleetgauge.sources import files
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.tables import conform_to_schema
from fleetgauge.sources.workspace import AtomicPublisher, generate_unique_path, staged

DEFAULT_NUM_PARTITIONS = 24

REPARTITIONED_SCHEMA = (
    "message_id bigint, new_key string, new_partition int, new_offset bigint, "
    "received_at timestamp, payload string"
)


def route(messages: DataFrame, partitions: int) -> DataFrame:
    """Add each message's ``new_key`` and the ``new_partition`` that a producer would assign it.

    The key is the payload's device ID, even if its other fields are invalid, falling back to the
    original key. A message with neither is routed by its original partition.
    """
    if partitions < 1:
        raise ValueError(f"a topic needs at least one partition, got {partitions}")
    payload_device_id = F.when(
        ~F.col("reason").eqNullSafe("malformed"), F.col("device_id")
    )
    fallback_partition = F.pmod("topic_partition", F.lit(partitions))
    return (
        decode(messages.withColumn("original", F.col("payload")))
        .withColumns(
            {
                "new_key": F.coalesce(payload_device_id, "message_key"),
                "payload": F.col("original"),
            }
        )
        .withColumn(
            "new_partition",
            F.coalesce(producer_partition("new_key", partitions), fallback_partition),
        )
        .select(*MESSAGE_ORDER, "payload", "new_key", "new_partition")
    )


def repartition_messages(
    messages: DataFrame, target: str, partitions: int = DEFAULT_NUM_PARTITIONS
) -> DataFrame:
    """Write the messages by new partition and offset, and return the copy.

    The copy is published only after validating that it holds every message exactly once, so a
    failed run leaves no output. An existing copy is validated in the same way and left unchanged.
    """
    spark = messages.sparkSession

    def read_and_validate(path: str) -> DataFrame:
        copy_df = conform_to_schema(
            spark.read.schema(REPARTITIONED_SCHEMA).parquet(path), REPARTITIONED_SCHEMA
        )
        expected = messages.selectExpr("message_id", "1 AS n")
        signed_counts = expected.union(copy_df.selectExpr("message_id", "-1 AS n"))
        if (
            not signed_counts.groupBy("message_id")
            .sum("n")
            .filter("`sum(n)` != 0")
            .isEmpty()
        ):
            raise ValueError(f"{target} does not hold every message exactly once")
        if files.read_text_file(spark, f"{path}/_partitions") != str(partitions):
            raise ValueError(f"{target} holds a copy with another number of partitions")
        return copy_df

    if files.exists(spark, target):
        return read_and_validate(target)
    parent, _, name = target.rstrip("/").rpartition("/")
    with AtomicPublisher(spark, parent or ".").draft(name) as staging_path:
        with staged(route(messages, partitions)) as routed:
            numbered = with_row_number(
                routed, ["new_partition"], MESSAGE_ORDER, "place"
            )
            output_df = conform_to_schema(
                numbered.withColumn("new_offset", F.col("place") - 1),
                REPARTITIONED_SCHEMA,
            )
            output_df = output_df.sortWithinPartitions("new_partition", "new_offset")
            output_df.write.partitionBy("new_partition").parquet(staging_path)
        files.write_text_file(spark, f"{staging_path}/_partitions", str(partitions))
        read_and_validate(staging_path)
    return conform_to_schema(
        spark.read.schema(REPARTITIONED_SCHEMA).parquet(target), REPARTITIONED_SCHEMA
    )


def repartition_topic_job(
    spark: SparkSession,
    data_dir: str,
    partitions: int = DEFAULT_NUM_PARTITIONS,
    output: str | None = None,
) -> DataFrame:
    """Copy the stored topic into more partitions, keyed by device, and return the copy."""
    target = output or generate_unique_path(spark, "topic-copy")
    return repartition_messages(Dataset(spark, data_dir).messages(), target, partitions)
