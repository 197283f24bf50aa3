"""Replay a stored table through a streaming job in its original arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.numbers import floor_div
from fleetgauge.sources import files
from fleetgauge.sources.topics import FileTopic
from fleetgauge.sources.workspace import temporary_folder
from fleetgauge.streaming.consumer import Consumer

DELIVERIES_SETTING = "spark.fleetgauge.replay.minDeliveries"

_ROWS_PER_CORE_AND_DELIVERY = 5_000_000
_MIN_ROWS_PER_FILE = 20_000
_MAX_FILES_PER_TASK = 3
_BACKLOG_DELIVERY_ID = -1


def replay(
    df: DataFrame,
    arrival_time_col: str,
    start_job: Callable[[Consumer], StreamingQuery],
    name: str = "replay",
    start_at: str = "earliest",
    backlog_before: datetime | None = None,
) -> None:
    """Deliver ``df`` to a new topic in ``arrival_time_col`` intervals and run the job on each.

    The job stops after every delivery and resumes from its checkpoint for the next, as it would
    under a scheduler. Rows earlier than ``backlog_before`` are preloaded before the first run.
    """
    spark = df.sparkSession
    with temporary_folder(spark, "replay") as temp_dir:
        topic = FileTopic(f"{temp_dir}/topic", df.schema.toDDL())
        consumer = Consumer(spark, topic, name, f"{temp_dir}/consumers", start_at)
        files.make_directory(spark, topic.path)
        for delivery_dir in _write_deliveries(
            df, arrival_time_col, backlog_before, f"{temp_dir}/pending"
        ):
            if files.exists(spark, f"{temp_dir}/pending/{delivery_dir}"):
                files.rename_directory(
                    spark,
                    f"{temp_dir}/pending/{delivery_dir}",
                    f"{topic.path}/{delivery_dir}",
                )
            start_job(consumer).awaitTermination()


def _write_deliveries(
    df: DataFrame, arrival_time_col: str, backlog_before: datetime | None, path: str
) -> list[str]:
    """Write one partition per equal time interval and return the directory names in order."""
    spark = df.sparkSession
    arrival_us = F.unix_micros(arrival_time_col)
    row_count, first_us, last_us = df.agg(
        F.count("*"), F.min(arrival_us), F.max(arrival_us)
    ).first()
    if row_count == 0:
        return ["delivery=0"]
    num_cores = spark.sparkContext.defaultParallelism
    num_deliveries = max(
        int(spark.conf.get(DELIVERIES_SETTING, "2")),
        math.ceil(row_count / (num_cores * _ROWS_PER_CORE_AND_DELIVERY)),
    )
    delivery_id, first_id = (
        floor_div(arrival_us - first_us, (last_us - first_us) // num_deliveries + 1),
        0,
    )
    if backlog_before is not None:
        is_backlog = F.col(arrival_time_col) < F.lit(backlog_before)
        delivery_id, first_id = (
            F.when(is_backlog, _BACKLOG_DELIVERY_ID).otherwise(delivery_id),
            _BACKLOG_DELIVERY_ID,
        )
    df = df.withColumn("delivery", delivery_id)
    if num_deliveries > _MAX_FILES_PER_TASK:
        df = df.hint("rebalance", "delivery")
    rows_per_file = max(
        _MIN_ROWS_PER_FILE, row_count // (num_deliveries * num_cores) + 1
    )
    df.write.partitionBy("delivery").option("maxRecordsPerFile", rows_per_file).parquet(
        path
    )
    return [f"delivery={i}" for i in range(first_id, num_deliveries)]
