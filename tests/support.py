"""Test helpers for building rows and running streaming jobs manually."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from math import ceil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetgauge.sources.topics import FileTopic
from fleetgauge.streaming.consumer import Consumer

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIDNIGHT = datetime(2024, 1, 1, tzinfo=UTC)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the arbitrary base time ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(minutes=minutes)


def epoch_ms(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def payload(
    device_id: object, event_ms: object, usage: object, **json_options: object
) -> str:
    return json.dumps(
        {"deviceId": device_id, "timestamp": event_ms, "cpuUsage": usage},
        **json_options,
    )


def percentile(values: Iterable[float], fraction: float) -> float | None:
    """Compute the nearest-rank percentile by sorting, or return None for empty input."""
    ordered = sorted(values)
    return (
        ordered[max(ceil(Fraction(str(fraction)) * len(ordered)), 1) - 1]
        if ordered
        else None
    )


def create_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = (tuple(row.values()) for row in table.to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class ManualFileTopic:
    """A file-backed topic that tests populate one Parquet file at a time."""

    def __init__(
        self, spark: SparkSession, root: Path, schema: str, **consumer_options
    ) -> None:
        self.folder, self._schema = root / "topic", schema
        self.folder.mkdir(parents=True)
        topic = FileTopic(str(self.folder), schema)
        self.consumer = Consumer(
            spark, topic, "test", f"{root}/consumers", **consumer_options
        )

    def send(self, rows: Sequence[tuple]) -> None:
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            create_arrow_table(rows, self._schema), self.folder / f"_{filename}"
        )
        (self.folder / f"_{filename}").rename(self.folder / filename)

    def run(self, start_job: Callable[..., StreamingQuery], *outputs: object) -> None:
        """Run a streaming job on the data sent so far and wait for it to terminate."""
        start_job(self.consumer, *outputs).awaitTermination()
