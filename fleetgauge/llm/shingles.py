"""Compute word shingles for a corpus and keep those shared by multiple documents.

Most shingles occur in only one document and cannot produce a match. All shingles are therefore
counted exactly in one shuffle, and only the shared ones are shuffled back. Shingles that occur in
exactly the same documents are merged into one *token*, whose *weight* is the number of shingles.

Shingles are 64-bit hashes. They are shuffled as arrays, one row per document slice and *shard*,
because one row per shingle would triple the shuffle size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    chain,
    hash_strings,
    slice_batches,
    splitmix64,
    positions_within_runs,
    find_run_offsets,
    offsets_to_run_ids,
)

_SHINGLES_PER_SHARD = 2**20
# A very common shingle would overflow its shard. To avoid this skew, hot shingles are collected up
# front (16 MiB at most) and partitioned by document instead. This does not affect the results.
_MAX_HOT_SHINGLES = 2**20
_MIN_HOT_REPEATS = 1000

_SHINGLE_STATS_SCHEMA = "node bigint, size bigint, digest binary, repeated array<bigint>, repeats array<bigint>"
_POSTINGS_SCHEMA = "shard int, node array<bigint>, shingle array<bigint>"
_TOKENS_SCHEMA = (
    "shard int, node array<bigint>, token array<bigint>, "
    "frequency array<bigint>, weight array<bigint>"
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles as one flat array, plus per-text offsets."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = np.append(
        hash_strings(words.vocabulary)[words.codes], np.zeros(width, np.uint64)
    )
    counts = np.diff(words.bounds)
    positions = positions_within_runs(words.bounds)
    words_left = np.repeat(counts, counts) - positions

    shingles = np.zeros(len(positions), np.uint64)
    for shift in range(width):
        shingles = chain(
            shingles, hashes[shift : shift + len(positions)] * (shift < words_left)
        )
    is_shingle = (words_left >= width) | (positions == 0)
    shingles = splitmix64(shingles[is_shingle]).view(np.int64)
    offsets = lengths_to_offsets(is_shingle)[words.bounds]

    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[find_run_offsets(shingles)] = is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def census(texts: DataFrame, width: int) -> DataFrame:
    """Compute the shingle set's ``size`` and 128-bit ``digest`` for each ``node`` and ``text``.

    The first row of each slice also lists the shingles ``repeated`` within that slice.
    """

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], width)
            digests = [
                xxhash.xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ]
            unique_shingles, counts = np.unique_counts(shingles)
            first_row_offsets = np.append(0, np.full(len(batch), np.sum(counts > 1)))
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "size": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "repeated": to_list_array(
                        first_row_offsets, unique_shingles[counts > 1]
                    ),
                    "repeats": to_list_array(first_row_offsets, counts[counts > 1]),
                }
            )

    return texts.mapInArrow(compute_stats, _SHINGLE_STATS_SCHEMA)


def shard_count(shingle_stats: DataFrame) -> int:
    """Return the number of shards needed for the shingles counted by :func:`census`."""
    return math.ceil(
        (shingle_stats.agg(F.sum("size")).first()[0] or 1) / _SHINGLES_PER_SHARD
    )


def sizes_by_shard(set_sizes: DataFrame, num_shards: int) -> DataFrame:
    """Return ``node`` and ``size`` arrays in the same ``shard`` as the nodes' shared tokens."""

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            yield _pack_by_shard(
                nodes, num_shards, node=nodes, size=batch["size"].to_numpy()
            )

    schema = "shard int, node array<bigint>, size array<bigint>"
    return set_sizes.select("node", "size").mapInArrow(assign_shards, schema)


def shared_tokens(
    texts: DataFrame, shingle_stats: DataFrame, width: int, num_shards: int
) -> DataFrame:
    """Return arrays of ``node``, ``token``, document ``frequency`` and ``weight`` by ``shard``.

    All tokens of a node are in one shard. A token may span several entries, whose weights must be
    summed.
    """
    hot = texts.sparkSession.sparkContext.broadcast(_find_hot_shingles(shingle_stats))

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], width)
            nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
            shard_keys = np.where(
                _lookup_repeat_counts(shingles, hot.value) > 0, nodes, shingles
            )
            yield _pack_by_shard(shard_keys, num_shards, node=nodes, shingle=shingles)

    def build_shared_tokens(postings: pa.Table) -> pa.Table:
        tokens = _shingles_to_tokens(
            flatten_column(postings, "node"),
            flatten_column(postings, "shingle"),
            hot.value,
        )
        return pa.table(_pack_by_shard(tokens["node"], num_shards, **tokens))

    postings = _distribute_round_robin(
        texts.mapInArrow(build_postings, _POSTINGS_SCHEMA), num_shards
    )
    return postings.groupBy("shard").applyInArrow(build_shared_tokens, _TOKENS_SCHEMA)


def flatten_column(shard: pa.Table, column: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(shard[column]).to_numpy()


def _pack_by_shard(
    shard_keys: np.ndarray, num_shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition entries by ``shard_keys`` into one row of arrays per non-empty shard."""
    shard_ids = (splitmix64(shard_keys) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    offsets = find_run_offsets(shard_ids[order])
    list_columns = {
        name: to_list_array(offsets, values[order]) for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[order[offsets[:-1]]].astype(np.int32), **list_columns}
    )


def _distribute_round_robin(df: DataFrame, num_shards: int) -> DataFrame:
    """Assign shards to partitions round-robin, as there are too few for hashing to balance."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards_per_partition = max(num_shards // num_partitions, 1)
    return df.repartitionById(math.ceil(num_shards / shards_per_partition), "shard")


def _find_hot_shingles(shingle_stats: DataFrame) -> pa.Table:
    return (
        shingle_stats.select(F.inline(F.arrays_zip("repeated", "repeats")))
        .groupBy("repeated")
        .agg(F.sum("repeats").alias("repeats"))
        .filter(F.col("repeats") >= _MIN_HOT_REPEATS)
        .orderBy(F.desc("repeats"), "repeated")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )


def _lookup_repeat_counts(shingles: np.ndarray, hot: pa.Table) -> np.ndarray:
    """Return each shingle's repeat count from ``hot``, or 0 if it is not a hot shingle."""
    return (
        hot["repeats"]
        .take(pc.index_in(shingles, hot["repeated"]))
        .fill_null(0)
        .to_numpy()
    )


def _shingles_to_tokens(
    nodes: np.ndarray, shingles: np.ndarray, hot: pa.Table
) -> dict[str, np.ndarray]:
    """Drop a shard's unshared shingles and merge the rest into tokens keyed by node-set hash."""
    order = np.argsort(shingles)
    nodes = nodes[order]
    offsets = find_run_offsets(shingles[order])
    unique_shingles = shingles[order[offsets[:-1]]]
    node_counts = np.diff(offsets)
    repeats = _lookup_repeat_counts(unique_shingles, hot)
    # A shard sees only some of a hot shingle's nodes, so each hot shingle stays a separate token.
    token_ids = np.where(
        repeats > 0,
        unique_shingles,
        np.add.reduceat(splitmix64(nodes), offsets[:-1]).view(np.int64),
    )
    frequency = np.where(repeats > 0, repeats, node_counts)

    shared_idx = np.flatnonzero((repeats > 0) | (node_counts > 1))
    _, first_idx, counts = np.unique(
        token_ids[shared_idx], return_index=True, return_counts=True
    )
    weights = np.zeros(len(unique_shingles), np.int64)
    weights[shared_idx[first_idx]] = counts
    output_mask = np.repeat(weights > 0, node_counts)
    shingle_idx = offsets_to_run_ids(offsets)[output_mask]
    return {
        "node": nodes[output_mask],
        "token": token_ids[shingle_idx],
        "frequency": frequency[shingle_idx],
        "weight": weights[shingle_idx],
    }
