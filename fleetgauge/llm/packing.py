"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each piece is assigned on arrival to the open sequence with the tightest fit. The number of open
sequences is capped; when another is needed, the fullest is closed (Csirik and Johnson, 2001).
A task therefore buffers no pieces and keeps only a few integers per open sequence, regardless of
input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.llm.arrays import (
    lengths_to_offsets,
    slice_batches,
    positions_within_runs,
    offsets_to_run_ids,
)
from fleetgauge.llm.encoders import make_encoder_getter
from fleetgauge.llm.frames import text_or_empty
from fleetgauge.sources.workspace import write_table

_TOKEN_ID = np.dtype("<u4")
_RUNS_PER_STREAM = 4


class OpenBins:
    """Best-fit bin packer with at most ``limit`` open bins.

    Bit ``f`` of the bitset is set when an open bin has exactly ``f`` free slots.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        self._bitset = self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin ID and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            if self._open == self._limit:
                self._take(_lowest_bit(self._bitset))
            self._by_free_space[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split the result if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` as little-endian unsigned 32-bit integers. Null or empty text yields only
    ``eos_id``. Rows with duplicate or null IDs are preserved, and other columns are ignored.
    """
    get_encoder = make_encoder_getter(docs.sparkSession, tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded = get_encoder().encode(batch["text"])
            counts = encoded.value_lengths().to_numpy()
            ids = np.insert(
                encoded.flatten().to_numpy(), lengths_to_offsets(counts)[1:], eos_id
            )
            offsets = lengths_to_offsets(counts // capacity + 1)
            doc_idx = offsets_to_run_ids(offsets)
            piece_idx = positions_within_runs(offsets)
            lengths = np.minimum(counts[doc_idx] + 1 - piece_idx * capacity, capacity)
            pieces = np.split(ids.astype(_TOKEN_ID), lengths_to_offsets(lengths)[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "token_ids": pa.array(
                        [piece.tobytes() for piece in pieces], pa.binary()
                    ),
                }
            )

    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    fields = "piece int, start bigint, length bigint, token_ids binary"
    return texts.mapInArrow(tokenize_batches, f"doc_id {texts.dtypes[0][1]}, {fields}")


def pack_sequences(
    pieces: DataFrame, capacity: int = 2048, open_bins: int = 8192
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing those columns if present.

    Requires ``doc_id``, ``piece`` and ``length``; other columns pass through. Pieces are
    hash-partitioned into independent streams and processed in runs of about ``open_bins``, longest
    first, so short pieces fill the gaps left by long ones. The result is deterministic across task
    retries, and independent of input partitioning when piece IDs are unique.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # The row ID is only a salt and tiebreaker for pieces that match on all three columns.
    row_id = F.monotonically_increasing_id()
    rows = pieces.select(F.struct("*"), "length", F.xxhash64("doc_id", "piece"), row_id)
    rows = write_table(rows.toDF("row", "length", "lot", "serial"))
    num_runs = max(math.ceil(rows.count() / open_bins), 1)
    if not rows.groupBy("lot").count().filter(F.col("count") > open_bins).isEmpty():
        rows = rows.withColumn("lot", F.xxhash64("lot", "serial"))
    run_id = F.pmod("lot", F.lit(num_runs))
    num_streams = math.ceil(num_runs / _RUNS_PER_STREAM)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = bins = None
        for batch in batches:
            placements = []
            for stream, length in zip(
                batch["stream"].to_pylist(), batch["length"].to_pylist()
            ):
                if stream != current_stream:
                    current_stream = stream
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length or 0)
                placements.append((bin_id * num_streams + stream, offset))
            yield pa.record_batch(
                [batch["row"], *map(pa.array, zip(*placements))], names=schema.names
            )

    schema = (
        StructType([rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        rows.withColumn("stream", run_id % num_streams)
        .repartition("stream")
        .sortWithinPartitions("stream", run_id, F.desc("length"), "lot", "serial")
        .mapInArrow(pack_partition, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id`` and collect its ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )


def _lowest_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1
