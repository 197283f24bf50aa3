"""Run vectorized NumPy code on many small groups at a time.

``applyInArrow`` calls Python once per group, which costs far more than processing a few dozen
rows. This module uses the same shuffle and sort, but passes each call a *chunk* of complete groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import fleetgauge

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(fleetgauge)

_SLICE_ELEMENTS = 2**16


def map_chunks(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    compact: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    """Apply ``func`` to chunks of complete groups. Row order within a group is not guaranteed.

    A chunk is one batch from :func:`slice_batches` plus the rest of its first group, so group size
    must be bounded. ``compact`` can shrink each slice before it is buffered, and must preserve
    group order.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, _ in iter_group_chunks(map(compact, slice_batches(batches))):
            yield from func(chunk).to_batches()

    return repartition_and_sort(df, keys).mapInArrow(process_partition, schema)


def repartition_and_sort(
    df: DataFrame, keys: Sequence[str], *sort_cols: Column | str
) -> DataFrame:
    """Repartition by ``keys`` and sort by a leading ``_hash`` column, so groups are contiguous."""
    # A single 64-bit column can be radix-sorted. A hash collision only makes groups arrive together.
    hashed_df = df.repartition(*keys).select(F.xxhash64(*keys).alias("_hash"), "*")
    return hashed_df.sortWithinPartitions("_hash", *sort_cols)


def start_of_last_group(batch: pa.RecordBatch) -> int:
    """Return the start index of the last group, which may continue in the next batch.

    The batch must come from :func:`repartition_and_sort`.
    """
    hashes = batch["_hash"].to_numpy()
    return int(np.searchsorted(hashes, hashes[-1]))


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of bounded size, measuring each row by its longest list.

    Spark fills a batch with thousands of rows, whether their lists hold one element or thousands.
    """
    for batch in batches:
        list_lengths = [
            np.diff(c.offsets) for c in batch.columns if pa.types.is_list(c.type)
        ]
        row_sizes = np.max([np.ones(len(batch), np.int64), *list_lengths], axis=0)
        slice_ids = (np.cumsum(row_sizes) - row_sizes) // _SLICE_ELEMENTS
        for start, stop in pairwise(
            np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
        ):
            yield batch[start:stop]


def iter_group_chunks(
    batches: Iterator[pa.RecordBatch], max_rows: float = math.inf
) -> Iterator[tuple[pa.Table, bool]]:
    """Yield ``(chunk, group_continues)`` pairs from the output of :func:`repartition_and_sort`.

    A group continues in the next chunk only once ``max_rows`` of its rows are buffered. By default,
    groups are never split.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = start_of_last_group(batch)
        if last_group_start > 0 or (
            buffer and buffer[0]["_hash"][0] != batch["_hash"][0]
        ):
            yield pa.Table.from_batches(
                [*buffer, batch[:last_group_start]]
            ).combine_chunks(), False
            buffer = []
        elif sum(map(len, buffer)) >= max_rows:
            yield pa.Table.from_batches(buffer).combine_chunks(), True
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks(), False
