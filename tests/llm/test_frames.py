"""Test deduplication of rows by ID."""

from __future__ import annotations

import pytest

from fleetgauge.llm import frames
from fleetgauge.llm.frames import deduplicate_by_id
from tests.llm.support import documents, sort_rows
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize("bitmap_words", [2**21, 1])
def test_keeps_max_text_per_id_regardless_of_bitmap_collisions(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(frames, "_BITMAP_WORDS", bitmap_words)
    expected = [*[(n, "b") for n in range(200)], *[(None, "a")] * 2]
    duplicates = [(n, text) for n in range(50) for text in (None, "a", "b")]
    docs_df = documents(spark, [*expected, *duplicates])
    deduplicated_df = deduplicate_by_id(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)
    assert deduplicated_df.dtypes == docs_df.dtypes


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "same", source) for source in ("a", "b", None, "c")]
    forward_result, reversed_result = (
        collect_sorted_rows(
            deduplicate_by_id(
                create_df(
                    spark, input_rows, "doc_id bigint, text string, id string"
                ).coalesce(1)
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert len(forward_result) == 1
