"""NumPy and Arrow utilities for operator code that runs inside Spark tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import fleetgauge

# Serialize functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(fleetgauge)

# Processing a text takes roughly 12x its size in memory, so batches are handled in slices.
_SLICE_SIZE = 2 * 2**20

_Built = TypeVar("_Built")


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts or lists, up to ``_SLICE_SIZE`` bytes or items plus one value."""
    # Workers are reused across stages, and array code allocates too few objects to trigger garbage
    # collection. Force it to free any tokenizer and word cache left over from an earlier stage.
    gc.collect()
    pa.default_memory_pool().release_unused()
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    splits = np.flatnonzero(np.diff(ends // _SLICE_SIZE)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(values)])
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_slices` to its ``text`` column."""
    return (batch[span] for batch in batches for span in iter_slices(batch["text"]))


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of its input at a time."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(values[span]) for span in iter_slices(values)])

    return F.arrow_udf(apply, return_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], _Built], source: bytes
) -> Callable[[], _Built]:
    """Return a getter that builds the object once per Python worker and caches it across tasks."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> _Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_build


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 step."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def chain(earlier: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one element. The result is order-sensitive."""
    return earlier * 0xD6E8FEB86659FD93 + following


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_runs(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.dictionary_encode()
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each string."""
    raw_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes)
    )
