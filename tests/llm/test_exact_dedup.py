"""Test exact deduplication against a reference implementation that groups by full text."""

from __future__ import annotations

import pytest

from fleetgauge.definitions import definition_of
from fleetgauge.llm import exact_dedup, frames
from fleetgauge.llm.exact_dedup import drop_exact_duplicates, mark_duplicates
from fleetgauge.llm.queries import exact_copies
from tests.comparison import assert_matches_sql
from tests.llm.support import documents, sort_rows, make_edge_case_rows
from tests.support import collect_sorted_rows

ROWS = [
    *make_edge_case_rows(),
    *enumerate(["a b", "a\n\tb ", " a  b", "ab", "AB", "a b"], 10),
    *enumerate(["x" * 100 + suffix for suffix in "aab"], 20),
]


def reference_mark_duplicates(rows):
    groups = {}
    for doc_id, text in sorted(
        rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)
    ):
        groups.setdefault(b"".join((text or "").encode().split()), []).append(
            (doc_id, text)
        )
    return [
        (*row, group[0][0], len(group), rank == 0)
        for group in groups.values()
        for rank, row in enumerate(group)
    ]


@pytest.mark.parametrize("bitmap_words", [2**21, 1])
def test_edge_cases_match_reference_regardless_of_bitmap_collisions(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(frames, "_BITMAP_WORDS", bitmap_words)
    marked_df = mark_duplicates(documents(spark, ROWS), ["*"])
    actual = collect_sorted_rows(
        marked_df, "doc_id", "text", "keep_id", "group_size", "kept"
    )
    assert actual == sort_rows(reference_mark_duplicates(ROWS))


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = documents(spark, [*ROWS, *[(n, "a hot text") for n in range(100, 3000)]])
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [row[:2] for row in reference_mark_duplicates(ROWS) if row[-1]]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [*expected, (100, "a hot text")]
    )


def test_computes_full_hash_only_when_length_and_prefix_match(spark, monkeypatch):
    hashed_ids = []
    original_by_full_hash = exact_dedup._by_full_hash

    def spy_by_full_hash(df):
        hashed_ids.extend(collect_sorted_rows(df, "doc_id"))
        return original_by_full_hash(df)

    monkeypatch.setattr(exact_dedup, "_by_full_hash", spy_by_full_hash)
    texts = ["own length", "a" * 99, "b" * 99, "c" * 98 + "d", "c" * 98 + "e"]
    assert drop_exact_duplicates(documents(spark, list(enumerate(texts)))).count() == 5
    assert hashed_ids == [(3,), (4,)]


def test_handles_empty_input(spark):
    assert mark_duplicates(documents(spark, [])).isEmpty()


def test_exact_copies_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        exact_copies(spark, medium_dir), definition_of(exact_copies), medium_dir
    )
