"""Exact deduplication by progressive refinement: compare length, then prefix, then full hash.

Texts are duplicates if they are identical after removing ASCII whitespace; null counts as empty.
Each group retains exactly one row: the longest original text, with ties broken by smallest id
(nulls last) and then arbitrarily. Every input row gets one result row, even if its id repeats.

The first two steps use only three numbers per document. Candidates are then filtered from the scan
with a fixed-size bitmap, so finding them shuffles no text and only candidates are hashed in full.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import (
    bitmap_slot,
    split_by_bitmap,
    text_or_empty,
    with_group_aggregates,
)
from fleetgauge.sources.workspace import staged, write_table

_WHITE_SPACE = "\t\n\v\f\r "
_PREFIX_CHARS = 64
_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def normalise_text(text: str | Column) -> Column:
    """Normalise text for comparison by removing ASCII whitespace and treating null as empty."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), _WHITE_SPACE, text_or_empty(text)
    )


def mark_duplicates(
    docs: DataFrame, columns: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``columns``, its group's ``keep_id`` and ``group_size``, and ``kept``.

    The three added columns replace any existing columns with the same names.
    """
    marked_df = _assign_duplicate_groups(docs, F.struct(*columns))
    names = [
        name
        for name in marked_df.select("row.*").columns
        if name.lower() not in _DEDUP_COLUMNS
    ]
    return marked_df.select(
        *[F.col("row")[name].alias(name) for name in names], *_DEDUP_COLUMNS
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by normalised text, preserving all columns."""
    return _assign_duplicate_groups(docs, F.struct("*")).filter("kept").select("row.*")


def _assign_duplicate_groups(docs: DataFrame, payload: Column) -> DataFrame:
    rows = docs.select(payload.alias("row"), "doc_id", "text", bitmap_slot("doc_id"))
    text = normalise_text("text")
    signatures_df = rows.select(
        "slot",
        F.octet_length(text).alias("length"),
        F.xxhash64(F.substring(text, 1, _PREFIX_CHARS)).alias("prefix"),
    )
    with staged(signatures_df) as signatures_df:
        matches_df = _find_duplicate_keys(
            _find_duplicate_keys(signatures_df, "length"), "length", "prefix"
        )
        # False positives from bitmap slot collisions are hashed too, and end up in groups of one.
        candidates_df, unique_df = split_by_bitmap(rows, matches_df)
    return _by_full_hash(candidates_df).union(
        unique_df.selectExpr("row", "doc_id", "1L", "true")
    )


def _find_duplicate_keys(signatures: DataFrame, *keys: str) -> DataFrame:
    counts_df = with_group_aggregates(
        signatures, keys, "slot", F.count("*").alias("count")
    )
    return counts_df.filter("count > 1").drop("count")


def _by_full_hash(rows: DataFrame) -> DataFrame:
    rank = F.struct(
        (-F.length(text_or_empty("text"))).alias("shortness"),
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        F.monotonically_increasing_id().alias("serial"),
    )
    digest = F.unhex(F.sha2(normalise_text("text"), 256))
    # Materialize so that a task retry cannot assign different serial numbers.
    hashed_df = write_table(
        rows.select("row", digest.alias("digest"), rank.alias("rank"))
    )
    aggregates = F.min("rank").alias("best"), F.count("*").alias("group_size")
    return with_group_aggregates(hashed_df, ["digest"], "rank", *aggregates).selectExpr(
        "row",
        "best.doc_id AS keep_id",
        "group_size",
        "rank.serial = best.serial AS kept",
    )
