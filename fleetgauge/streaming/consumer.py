"""Named topic consumers and the state they persist between micro-batches.

Spark's keyed state cannot support jobs that need a global clock that advances with every row, or a
hot key distributed across many tasks. These jobs store their state as tables in the checkpoint
directory, where it can be joined and aggregated like any other input.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.settings import to_millis
from fleetgauge.sources import files
from fleetgauge.sources.tables import conform_to_schema, create_empty_df
from fleetgauge.sources.topics import FileTopic, Topic
from fleetgauge.sources.workspace import AtomicPublisher, scratch_scope, staged

START_POSITIONS = ("earliest", "latest")

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_PRIOR_STATE_MARKER = "earlier_kept"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MicroBatch:
    """Context for one micro-batch. A retry has the same ``label`` and the same starting state."""

    spark: SparkSession
    number: int
    label: str
    state_folder: str
    kept_folder: str

    def rows(self, name: str, schema: str, num_batches: int = 1) -> DataFrame:
        """Read a state table from the last ``num_batches`` batches; empty for the first batch."""
        batch_ids = range(max(self.number - num_batches, 0), self.number)
        paths = [
            f"{self.state_folder}/batch={batch_id}/{name}" for batch_id in batch_ids
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def value(self, name: str, initial: Any) -> Any:
        """Read a small JSON value saved by the previous batch; ``initial`` for the first batch."""
        path = f"{self.state_folder}/batch={self.number - 1}/{name}.json"
        return (
            json.loads(files.read_text_file(self.spark, path))
            if self.number
            else initial
        )

    def keep_earlier(self, num_batches: int) -> None:
        """Retain the state of ``num_batches`` earlier batches so the next batch can also read it."""
        self.keep_value(_PRIOR_STATE_MARKER, num_batches)

    def keep_rows(self, name: str, schema: str, df: DataFrame) -> None:
        conform_to_schema(df, schema).write.parquet(f"{self.kept_folder}/{name}")

    def keep_value(self, name: str, value: Any) -> None:
        files.write_text_file(
            self.spark, f"{self.kept_folder}/{name}.json", json.dumps(value)
        )


BatchProcessor = Callable[[DataFrame, MicroBatch], None]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Consumer:
    """A named topic consumer with a starting position and an optional trigger interval.

    ``start_at`` only applies to the first run; restarts resume from the checkpoint.
    Without an ``interval``, the consumer processes all available data and stops.
    """

    spark: SparkSession
    topic: Topic
    name: str
    checkpoint_root: str
    start_at: str = "earliest"
    interval: timedelta | None = None

    def __post_init__(self) -> None:
        if self.start_at not in START_POSITIONS:
            raise ValueError(
                f"start_at must be one of {START_POSITIONS}, got {self.start_at!r}"
            )

    @property
    def checkpoint(self) -> str:
        return f"{self.checkpoint_root}/{self.name}"

    def run(
        self, processor: BatchProcessor, transform: Transform = lambda stream: stream
    ) -> StreamingQuery:
        """Start a query that applies ``transform`` to each row and ``processor`` to each batch."""
        return self._start(transform, "append", processor)

    def run_aggregation(
        self,
        aggregate: Transform,
        output_mode: str,
        processor: BatchProcessor,
        state_partitions: int,
    ) -> StreamingQuery:
        """Start a query backed by Spark's state store. ``processor`` receives each batch's output.

        Each of the ``state_partitions`` writes files in every batch, regardless of its key count.
        """

        def process_materialized(batch_df: DataFrame, batch: MicroBatch) -> None:
            # Spark commits state as rows are consumed, so read the batch in full, exactly once.
            with staged(batch_df) as staged_df:
                processor(staged_df, batch)

        original_partitions = self.spark.conf.get(_PARTITIONS_SETTING)
        self.spark.conf.set(_PARTITIONS_SETTING, state_partitions)
        try:
            return self._start(aggregate, output_mode, process_materialized)
        finally:
            self.spark.conf.set(_PARTITIONS_SETTING, original_partitions)

    def _start(
        self, transform: Transform, output_mode: str, processor: BatchProcessor
    ) -> StreamingQuery:
        spark = self.spark
        marker_path = f"{self.checkpoint}/subscribed"
        handler = self._with_state(processor)

        def start_query(stream: DataFrame, **trigger: Any) -> StreamingQuery:
            writer = (
                transform(stream).writeStream.outputMode(output_mode).trigger(**trigger)
            )
            return writer.foreachBatch(handler).start(
                checkpointLocation=f"{self.checkpoint}/stream"
            )

        if not files.exists(spark, marker_path):
            if self.start_at == "latest" and isinstance(self.topic, FileTopic):
                start_query(
                    self.topic.skipping_backlog(spark), availableNow=True
                ).awaitTermination()
            files.write_text_file(spark, marker_path, self.start_at)
        stream = self.topic.stream(spark, self.name, self.start_at)
        if self.interval is None:
            return start_query(stream, availableNow=True)
        return start_query(
            stream, processingTime=f"{to_millis(self.interval)} milliseconds"
        )

    def _with_state(
        self, processor: BatchProcessor
    ) -> Callable[[DataFrame, int], None]:
        """Wrap ``processor`` in a stateful ``foreachBatch`` handler.

        A batch's state is published after all of its outputs, so it doubles as a commit marker.
        """
        state_dir = f"{self.checkpoint}/state"
        consumer_id = self._identity()
        publisher = AtomicPublisher(self.spark, state_dir)

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            if files.exists(self.spark, f"{state_dir}/batch={batch_id}"):
                return
            start_time = time.monotonic()
            with publisher.draft(f"batch={batch_id}") as staging_dir, scratch_scope(
                self.spark
            ):
                processor(
                    batch_df,
                    MicroBatch(
                        self.spark,
                        batch_id,
                        f"{batch_id:010d}-{consumer_id}",
                        state_dir,
                        staging_dir,
                    ),
                )
            for path in list_obsolete_state(self.spark, self.checkpoint):
                publisher.withdraw(path)
            _log.info(
                "%s: batch %d took %.1f s",
                self.name,
                batch_id,
                time.monotonic() - start_time,
            )

        return handle_batch

    def _identity(self) -> str:
        """Get or create the consumer ID stored in the checkpoint.

        It distinguishes this consumer's batches from those of a consumer that writes to the same
        outputs from a new checkpoint.
        """
        path = f"{self.checkpoint}/identity"
        if not files.exists(self.spark, path):
            with AtomicPublisher(self.spark, self.checkpoint).draft(
                "identity"
            ) as staging_dir:
                files.make_directory(self.spark, f"{staging_dir}/id={uuid.uuid4().hex}")
        return files.list_child_names(self.spark, path)[0].removeprefix("id=")


def list_obsolete_state(spark: SparkSession, checkpoint: str) -> list[str]:
    """List the state directories that a consumer no longer needs.

    Those written by earlier runs are left for the checkpoint's owner to delete.
    """
    names = files.list_child_names(spark, f"{checkpoint}/state")
    batch_ids = sorted(int(name.removeprefix("batch=")) for name in names)
    if not batch_ids:
        return []
    marker_path = f"{checkpoint}/state/batch={batch_ids[-1]}/{_PRIOR_STATE_MARKER}.json"
    min_retained_id = batch_ids[-1] - (
        int(files.read_text_file(spark, marker_path))
        if files.exists(spark, marker_path)
        else 0
    )
    return [
        f"{checkpoint}/state/batch={batch_id}"
        for batch_id in batch_ids
        if batch_id < min_retained_id
    ]
