"""Compute exact token counts, encoding large documents as overlapping chunks across the cluster.

A chunk that starts or ends mid-word is tokenized incorrectly at that edge. Adjacent chunks are
therefore spliced at a token boundary in their overlap that is stable in both: the left chunk is
correct before it and the right chunk after it. If any overlap has no such boundary, the document is
retried with larger overlaps, until it fits in a single chunk if necessary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import slice_batches, sliced_udf
from fleetgauge.llm.encoders import (
    JsonEncoder,
    SentencePieceEncoder,
    make_encoder_getter,
)
from fleetgauge.llm.frames import salted_inner_join, text_or_empty
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.sources.workspace import scratch_scope, write_table

_OVERLAP_GROWTH_FACTOR = 8

# A chunk's token count, plus maps from each overlap boundary to the number of tokens that a splice
# there would trim.
_SPLICES_SCHEMA = "tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>"
_SPLICE_MAP_TYPE = pa.map_(pa.int64(), pa.int64())

_EncoderGetter = Callable[[], JsonEncoder | SentencePieceEncoder]


def count_tokens(
    docs: DataFrame, tokenizer: str, chunk_chars: int = 2**15, overlap_chars: int = 256
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full ``text``.

    ``tokenizer`` is the path to a tokenizer file. Counts match the tokenizer library at any chunk
    size. Null text is treated as empty, rows with duplicate or null IDs are preserved, and other
    columns are ignored. Duplicate large texts are encoded only once.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError(
            "the overlap must be at least one character and at most a chunk"
        )
    get_encoder = make_encoder_getter(docs.sparkSession, tokenizer)
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_large = F.col("n_bytes") > chunk_chars + overlap_chars

    count_udf = sliced_udf(
        lambda batch: get_encoder().encode(batch).value_lengths().cast("int64"),
        "bigint",
    )
    small_doc_counts = texts.filter(~is_large).select(
        "doc_id", "n_bytes", count_udf("text").alias("n_tokens")
    )

    large_docs = texts.filter(is_large).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    with scratch_scope(docs.sparkSession) as outer_scope:
        counts = _count_by_chunks(large_docs, get_encoder, chunk_chars, overlap_chars)
        large_doc_counts = salted_inner_join(
            write_table(large_docs.drop("text")), counts, ["digest"], "doc_id"
        )
        return small_doc_counts.union(
            write_table(large_doc_counts.select(small_doc_counts.columns), outer_scope)
        )


def _count_by_chunks(
    texts: DataFrame, get_encoder: _EncoderGetter, stride: int, overlap: int
) -> DataFrame:
    """Compute ``n_tokens`` per distinct ``digest``, retrying unaligned texts with more overlap."""
    attempts, pending = [], texts
    while True:
        chunks = _split_into_chunks(pending, stride, overlap).dropDuplicates(
            ["digest", "start"]
        )
        encoded = write_table(_encode_chunks(chunks, get_encoder, stride, overlap))
        attempts.append(write_table(_merge_chunk_counts(encoded, stride)))
        failed = attempts[-1].filter("NOT is_aligned").select("digest")
        if failed.isEmpty():
            return reduce(DataFrame.union, attempts).filter("is_aligned")
        pending = texts.join(broadcast_if_small(failed), "digest", "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR
        stride = max(stride, overlap)


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks.

    This runs in Python, where a substring's cost depends on its length and not on its offset.
    """

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "digest": row["digest"],
                        "start": i,
                        "text": row["text"][i : i + chunk_length],
                    }
                    for row in batch.to_pylist()
                    for i in range(0, max(len(row["text"]) - overlap, 1), stride)
                ]
            )

    chunk_length = stride + overlap
    return texts.select("digest", "text").mapInArrow(
        split_texts, "digest binary, start long, text string"
    )


def _encode_chunks(
    chunks: DataFrame, get_encoder: _EncoderGetter, stride: int, overlap: int
) -> DataFrame:
    """Replace each chunk's text with its token count and splice points relative to the overlap."""

    def find_splice_points(chunk: str) -> dict[str, object]:
        num_tokens, tokens_before = get_encoder().stable_boundaries(chunk)
        return {
            "tokens": num_tokens,
            "head": [(pos, n) for pos, n in tokens_before.items() if pos < overlap],
            "tail": [
                (pos - stride, num_tokens - n)
                for pos, n in tokens_before.items()
                if pos >= stride
            ],
        }

    def encode_batch(texts: pa.Array) -> pa.Array:
        fields = {
            "tokens": pa.int64(),
            "head": _SPLICE_MAP_TYPE,
            "tail": _SPLICE_MAP_TYPE,
        }
        return pa.array(map(find_splice_points, texts.to_pylist()), pa.struct(fields))

    encoded = chunks.withColumn(
        "splices", sliced_udf(encode_batch, _SPLICES_SCHEMA)("text")
    )
    return encoded.select("digest", "start", "splices.*")


def _merge_chunk_counts(encoded: DataFrame, stride: int) -> DataFrame:
    """Merge chunk counts into ``n_tokens`` per text.

    The count is valid if ``is_aligned``, meaning all adjacent chunks share a splice point.
    """
    previous = encoded.select(
        "digest", (F.col("start") + stride).alias("start"), "tail"
    )
    chunk_pairs = encoded.drop("tail").join(previous, ["digest", "start"], "left")
    splice_point = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("head"))
    )
    num_trimmed = F.try_element_at("tail", splice_point) + F.try_element_at(
        "head", splice_point
    )
    chunk_pairs = chunk_pairs.withColumn(
        "cut_off", F.when(F.col("start") == 0, 0).otherwise(num_trimmed)
    )
    return chunk_pairs.groupBy("digest").agg(
        F.sum(F.col("tokens") - F.col("cut_off")).alias("n_tokens"),
        F.every(F.col("cut_off").isNotNull()).alias("is_aligned"),
    )
