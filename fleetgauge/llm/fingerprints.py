"""Order MinHash: fingerprints whose similarity tracks edit distance (Marçais et al., 2019).

Plain MinHash treats a text as a set, so it cannot detect repeated or reordered passages. Here each
k-mer of code points is tagged with its occurrence number. The smallest few under a random
permutation are sorted by text position and hashed as a tuple. A fingerprint is many such hashes.

All permutations share one sort: each ranks the k-mers in its own hash bucket first, and falls back
to the remaining k-mers, ranked by a second hash, only if that bucket has too few.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    chain,
    splitmix64,
    positions_within_runs,
    find_run_offsets,
    sliced_udf,
)
from fleetgauge.llm.frames import text_or_empty

_HEX_DIGITS = 8
# Pack the position into the low 32 bits of each hash; sorting these is cheaper than an argsort.
_POSITION = np.uint64(2**32 - 1)
_HASH = np.uint64(2**64 - 2**32)


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of ``tuples`` hashes, each covering ``tuple_size`` k-mers.

    A k-mer is ``kmer_chars`` code points. Null text is treated as empty. A text shorter than a
    k-mer yields one k-mer, and a text with fewer than ``tuple_size`` k-mers uses all of them in
    every tuple. A task needs about 50 bytes of memory per code point of its longest text.
    """

    kmer_chars: int = 8
    tuple_size: int = 2
    tuples: int = 64

    def __post_init__(self) -> None:
        if min(self.kmer_chars, self.tuple_size, self.tuples) < 1:
            raise ValueError("k-mers, tuples and fingerprints cannot be empty")

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``fingerprint`` column, computed from ``text``."""
        return docs.withColumn("fingerprint", self.fingerprint("text"))

    def fingerprint(self, text: str | Column) -> Column:
        """Return a deterministic fingerprint of the full text as a hex string."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            return pa.array(map(self._signature, texts.to_pylist()), pa.string())

        return sliced_udf(compute_signatures, "string")(text_or_empty(text))

    def likeness(self, fingerprint: str | Column, other: str | Column) -> Column:
        """Return the fraction of matching tuple hashes, or null if either fingerprint is null."""

        def split_hashes(hex_string: str | Column) -> Column:
            return F.regexp_extract_all(hex_string, F.lit(f"(.{{{_HEX_DIGITS}}})"))

        matches = F.zip_with(
            split_hashes(fingerprint), split_hashes(other), lambda a, b: a == b
        )
        return F.array_size(F.array_remove(matches, False)) / self.tuples

    def _signature(self, text: str) -> str:
        smallest = self._smallest(_numbered(self._kmers(text)))
        in_text_order = np.take_along_axis(
            smallest, np.argsort(smallest & _POSITION), axis=1
        )
        hashes = reduce(
            chain, in_text_order.T >> 32, np.arange(self.tuples, dtype=np.uint64)
        )
        return (splitmix64(hashes) >> 32).astype(">u4").tobytes().hex()

    def _kmers(self, text: str) -> np.ndarray:
        code_points = np.zeros(max(len(text), self.kmer_chars), np.uint64)
        code_points[: len(text)] = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
        count = len(code_points) - self.kmer_chars + 1
        return splitmix64(
            reduce(chain, (code_points[i : i + count] for i in range(self.kmer_chars)))
        )

    def _smallest(self, kmers: np.ndarray) -> np.ndarray:
        """Return the smallest occurrence-tagged k-mers, with one row per permutation."""
        size = min(self.tuple_size, len(kmers))
        bucket_width = -(-(2**32) // self.tuples)
        buckets = (kmers >> 32) // bucket_width
        offsets = np.searchsorted(buckets, np.arange(self.tuples + 1, dtype=np.uint64))
        indices = offsets[:-1, None] + np.arange(size)
        sparse_buckets = np.flatnonzero(np.diff(offsets) < size)
        if len(sparse_buckets):
            permutation_ids = sparse_buckets[:, None].astype(np.uint64)
            ranks = splitmix64((kmers & _HASH) | permutation_ids) * (
                buckets != permutation_ids
            )
            indices[sparse_buckets] = np.argpartition(ranks, size - 1, axis=1)[:, :size]
        return kmers[indices]


def _numbered(kmers: np.ndarray) -> np.ndarray:
    """Return sorted hashes of (k-mer, occurrence number), packed with their text positions."""
    sorted_kmers = np.sort((kmers & _HASH) | np.arange(len(kmers), dtype=np.uint64))
    hashes = sorted_kmers & _HASH
    occurrences = positions_within_runs(find_run_offsets(hashes)).view(np.uint64)
    return np.sort(
        (splitmix64(hashes | occurrences) & _HASH) | (sorted_kmers & _POSITION)
    )
