"""A streaming job that updates the serving tables and serves read requests from them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import schemas
from fleetgauge.operators.writes import net_writes
from fleetgauge.plans.serving.as_of import (
    RESPONSES_SCHEMA,
    get_device_responses_as_of,
    get_top_n_responses_as_of,
)
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.serving_tables import ServingTables
from fleetgauge.sources.tables import BatchLog, conform_to_schema
from fleetgauge.sources.workspace import generate_unique_path, run_concurrently, staged
from fleetgauge.streaming.consumer import MicroBatch, Consumer
from fleetgauge.streaming.replay import replay

# Each row in this topic is either a write or a request; the other type's columns are null.
WRITES_AND_REQUESTS_SCHEMA = (
    f"{schemas.METRIC_WRITES_SCHEMA}, {schemas.REQUESTS_SCHEMA}"
)


def start_live_store(
    consumer: Consumer, tables: ServingTables, answers: BatchLog
) -> StreamingQuery:
    """Upsert writes into both serving tables and serve each request as of its request time.

    A batch's responses are logged before its writes are applied, so a retry finds either the
    responses already logged or the tables unchanged.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with staged(
            conform_to_schema(
                batch_df.dropna(subset="write_id"), schemas.METRIC_WRITES_SCHEMA
            )
        ) as writes:
            if not answers.holds(batch.label):
                device_responses, top_n_responses = run_concurrently(
                    batch.spark,
                    lambda: get_device_responses_as_of(
                        batch_df, writes, tables.by_device
                    ),
                    lambda: get_top_n_responses_as_of(
                        batch_df, writes, tables.by_window
                    ),
                )
                answers.append(device_responses.union(top_n_responses), batch.label)
            tables.upsert(net_writes(writes))

    tables.create_if_absent()
    return consumer.run(process_batch)


def serve_live_store_job(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Replay the write log and request log together and return the response to each request."""
    dataset = Dataset(spark, data_dir)
    responses = BatchLog(
        spark, generate_unique_path(spark, "answers"), RESPONSES_SCHEMA
    )
    records = dataset.writes().unionByName(
        dataset.requests().drop("failure"), allowMissingColumns=True
    )
    job = partial(
        start_live_store, tables=dataset.working_copies(store), answers=responses
    )
    replay(
        records.withColumn("time", F.coalesce("written_at", "requested_at")),
        "time",
        job,
    )
    return responses.read()
