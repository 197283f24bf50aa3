"""Digests of *panes*: the samples of a key that belong to the same windows.

A digest is one row with sorted ``values`` and their ``weights``, regardless of pane size. As in a
t-digest, values whose ranks fall in the same cell are merged, and cells narrow towards both tails.
Each cell is represented by its median, and the minimum and maximum are never merged. Counts and
extremes are therefore always exact, and everything else is exact as long as no cell spans more
than one rank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.operators.chunks import (
    repartition_and_sort,
    slice_batches,
    start_of_last_group,
)

# Lossless for panes of up to 1,300 values. Beyond that, rank error is about 0.04 % per merge.
CELLS = 2048

DIGEST_COLUMNS = ("values", "weights")

# Each Python worker on an executor has its own buffer of this size.
_BUFFERED_POINTS = 2**17
# Compression needs about 250 bytes per point, so buffered groups are processed a few at a time.
_POINTS_PER_PART = 2**13


def singleton_digest(value: str = "value") -> dict[str, Column]:
    """Return the columns of a digest containing a single value."""
    return {"values": F.array(value), "weights": F.array(F.lit(1).cast("long"))}


def digest(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a digest of each group's ``value`` column, which must not be null."""
    schema = (
        samples.withColumns(singleton_digest()).select(*keys, *DIGEST_COLUMNS).schema
    )
    return _reduce_by_key(samples.select(*keys, "value"), keys, schema)


def merge(digests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the digests of each group."""
    rows = digests.select(*keys, *DIGEST_COLUMNS)
    return _reduce_by_key(rows, keys, rows.schema)


def as_points(
    digests: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten digests into arrays of each point's row index, value and weight."""
    values, weights = (
        pc.list_flatten(digests[name]).to_numpy() for name in DIGEST_COLUMNS
    )
    return pc.list_parent_indices(digests["values"]).to_numpy(), values, weights


def gathered(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Concatenate values or digests, grouped by all other columns. Does not compress or sort."""
    rows = _as_digests(rows)
    key_batch = rows.drop_columns(DIGEST_COLUMNS)
    group_ids = _assign_group_ids(key_batch, key_batch.column_names)
    order = np.argsort(group_ids)
    group_offsets = np.append(0, np.cumsum(np.bincount(group_ids)))
    result = key_batch.take(order[group_offsets[:-1]])
    for name in DIGEST_COLUMNS:
        lists = rows[name].take(order)
        combined = pa.ListArray.from_arrays(
            lists.offsets.take(group_offsets), lists.values, lists.type
        )
        result = result.append_column(name, combined)
    return result


def _reduce_by_key(
    rows: DataFrame, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """Reduce values or digests with a map-side combine and a final merge after the shuffle.

    Each task buffers a bounded number of points. The map side flushes data that does not compress.
    The reduce side flushes only complete groups, so each yields one digest regardless of its size.
    """

    def merge_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_incrementally(
            map(_as_digests, batches), keys, _count_rows_to_flush
        )

    def merge_final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digests in _merge_incrementally(
            batches, ["_hash", *keys], start_of_last_group
        ):
            yield digests.drop_columns("_hash")

    return repartition_and_sort(
        rows.mapInArrow(merge_partial, schema), keys
    ).mapInArrow(merge_final, schema)


def _merge_incrementally(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    count_ready: Callable[[pa.RecordBatch], int],
) -> Iterator[pa.RecordBatch]:
    """Merge whenever the buffer fills. ``count_ready`` returns how many leading rows to flush."""
    buffer, num_points = [], 0
    for batch in slice_batches(batches):
        buffer.append(batch)
        num_points += _count_points(batch)
        if num_points > _BUFFERED_POINTS:
            yield from _merge_and_flush(buffer, keys, count_ready)
            num_points = _count_points(buffer[0])
    if num_points:
        yield from _merge_and_flush(buffer, keys, len)


def _merge_and_flush(
    buffer: list[pa.RecordBatch],
    keys: Sequence[str],
    count_ready: Callable[[pa.RecordBatch], int],
) -> Iterator[pa.RecordBatch]:
    """Merge the buffer, yield the digests that are ready and keep the rest buffered.

    Rows are copied because a slice would keep the whole merged batch alive during the next merge.
    """
    merged = pa.concat_batches(list(_merge_groups(_drain_buffer(buffer), keys)))
    num_ready = count_ready(merged)
    buffer.append(merged.take(np.arange(num_ready, len(merged))))
    for start in range(0, num_ready, _POINTS_PER_PART):
        yield merged.take(np.arange(start, min(start + _POINTS_PER_PART, num_ready)))


def _drain_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(buffer)
    buffer.clear()
    return rows


def _count_rows_to_flush(digests: pa.RecordBatch) -> int:
    return len(digests) if 2 * _count_points(digests) > _BUFFERED_POINTS else 0


def _count_points(digests: pa.RecordBatch) -> int:
    return len(digests["values"].flatten())


def _as_digests(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Wrap scalar values as singleton digests. This is done in Arrow, where it is zero-copy."""
    if "values" in rows.column_names:
        return rows
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32))
    return (
        rows.drop_columns("value")
        .append_column("values", pa.ListArray.from_arrays(offsets, rows["value"]))
        .append_column(
            "weights", pa.ListArray.from_arrays(offsets, pa.repeat(1, len(rows)))
        )
    )


def _assign_group_ids(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a zero-based group ID for each row. IDs follow ``_hash`` order if it is a key."""
    group_ids = np.zeros(len(rows), np.int64)
    if "_hash" in keys:
        # Hashes are nearly all distinct, so a dictionary encoding would be larger than the rows.
        _, group_ids = np.unique(rows["_hash"].to_numpy(), return_inverse=True)
    for name in [key for key in keys if key != "_hash"]:
        codes = rows[name].dictionary_encode().indices.to_numpy()
        _, group_ids = np.unique(group_ids * len(rows) + codes, return_inverse=True)
    return group_ids


def _merge_groups(
    rows: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Merge rows into one digest per group, processing a few complete groups at a time."""
    row_indices, values, weights = as_points(rows)
    group_ids = _assign_group_ids(rows, keys)[row_indices]
    # Sorting by value, then by group and rank packed into one int64, is far cheaper than a lexsort.
    order = np.argsort(values)
    order = order[np.sort(group_ids[order] << 32 | np.arange(len(values))) % 2**32]
    group_ids = group_ids[order]
    starts = np.unique(np.searchsorted(group_ids, group_ids[::_POINTS_PER_PART]))
    for start, stop in pairwise([*starts, len(order)]):
        indices = order[start:stop]
        group_starts, digests = _compress_points(
            group_ids[start:stop] - group_ids[start], values[indices], weights[indices]
        )
        key_columns = rows.select(keys).take(row_indices[indices[group_starts]]).columns
        yield pa.record_batch(key_columns + digests, schema=rows.schema)


def _compress_points(
    group_ids: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, list[pa.Array]]:
    """Compress points sorted by group and value. Return group start indices and digest columns."""
    group_offsets = np.flatnonzero(np.diff(group_ids, prepend=-1, append=-1))
    cum_weights = np.append(0, np.cumsum(weights))
    quantiles = (
        cum_weights[:-1] - cum_weights[group_offsets][group_ids] + weights / 2
    ) / np.diff(cum_weights[group_offsets])[group_ids]
    cells = np.floor(CELLS / np.pi * np.arcsin(2 * quantiles - 1))
    is_edge = np.diff(cells, prepend=np.inf, append=np.inf) != 0
    is_edge[group_offsets] = is_edge[group_offsets[:-1] + 1] = is_edge[
        group_offsets[1:] - 1
    ] = True
    edges = np.flatnonzero(is_edge)
    median_indices = (
        np.searchsorted(
            cum_weights,
            (cum_weights[edges[:-1]] + cum_weights[edges[1:]]) // 2,
            "right",
        )
        - 1
    )

    list_offsets = pa.array(np.searchsorted(edges, group_offsets), pa.int32())
    compressed = values[median_indices], np.diff(cum_weights[edges])
    return group_offsets[:-1], [
        pa.ListArray.from_arrays(list_offsets, points) for points in compressed
    ]
