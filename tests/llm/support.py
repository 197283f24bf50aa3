"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "Ünïcödé İ ΣΟΦΟΣ é   漢字 🌡 \U00013000 \x00\x1f",
    "it's <|endoftext|>we'll 12345 <s> \\ <",
]

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row slot word bits rank digest count length prefix node size token component_id n_shingles "
    "keep_id kept score target lot shard piece start offset sequence_id token_ids n_tokens n_bytes "
    "fingerprint licenses license_sentences host cohort segment header _salt"
).split()


def generate_prose(num_words: int, seed: int = 0) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    syllables = "ka lo mi tur en sha vo ri pel an ost qué".split()
    punctuation = [*[""] * 9, ".", ","]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(punctuation)
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and text, with extra conflicting column names."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows with null, empty, unusual and very long text, and null, duplicate and extreme IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), generate_prose(long_text_words)),
        (2**63 - 1, generate_prose(30, 1)),
        *[(50, generate_prose(30, 2))] * 2,
        (50, generate_prose(30, 3)),
        (None, generate_prose(30, 1)),
        (None, None),
    ]


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching :func:`tests.support.collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
