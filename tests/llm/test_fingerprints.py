"""Test Order MinHash estimates against the exact order similarity."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import comb

import pytest

from fleetgauge.llm.fingerprints import OrderMinHash
from tests.llm.support import documents, make_edge_case_rows, generate_prose
from tests.support import create_df, collect_sorted_rows


def order_similarity(text_a, text_b, k):
    """Return the fraction of occurrence-indexed k-mer pairs found in both texts in the same order."""

    def get_kmer_positions(text):
        counts, positions = Counter(), {}
        for n in range(len(text) - k + 1):
            counts[text[n : n + k]] += 1
            positions[text[n : n + k], counts[text[n : n + k]]] = n
        return positions

    a = get_kmer_positions(text_a)
    b = get_kmer_positions(text_b)
    num_concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return num_concordant / comb(len(a.keys() | b.keys()), 2)


def estimate_similarities(spark, minhash, pairs):
    df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    df = df.withColumns({name: minhash.fingerprint(name) for name in "ab"})
    return [
        similarity
        for _, similarity in collect_sorted_rows(
            df.select("n", minhash.likeness("a", "b"))
        )
    ]


def test_estimate_approximates_exact_order_similarity(spark):
    text_a = generate_prose(60, 1)
    text_b = generate_prose(60, 2)
    pairs = [
        (text_a, text_a),
        (text_a, text_b),
        (text_a, text_a.replace("ka", "ko", 3)),
        (text_a + text_b, text_b + text_a),
        (text_a, text_a * 2),
        ("ab" * 50, "ab" * 70),
    ]
    estimates = estimate_similarities(
        spark, OrderMinHash(kmer_chars=6, tuples=2000), pairs
    )
    assert estimates == pytest.approx(
        [order_similarity(*pair, 6) for pair in pairs], abs=0.04
    )


def test_long_text_similarity_decreases_with_edits_and_reordering(spark):
    text = generate_prose(20_000)
    first_half = text[: len(text) // 2]
    second_half = text[len(text) // 2 :]
    variants = [
        text[:-500],
        second_half + first_half,
        first_half + generate_prose(10_000, 1),
        generate_prose(20_000, 2),
    ]
    estimates = estimate_similarities(
        spark, OrderMinHash(tuples=1000), [(text, variant) for variant in variants]
    )
    assert estimates == sorted(estimates, reverse=True)
    assert estimates[0] > 0.95
    assert estimates[1] < 0.6


def test_preserves_edge_case_rows_and_fingerprints_match_only_for_equal_text(spark):
    rows = make_edge_case_rows()
    actual = collect_sorted_rows(
        OrderMinHash().with_fingerprints(documents(spark, rows)), "text", "fingerprint"
    )
    assert len(actual) == len(rows)
    assert {len(fingerprint) for _, fingerprint in actual} == {512}
    distinct_pairs = {(text or "", fingerprint) for text, fingerprint in actual}
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len(set(dict(distinct_pairs).values()))
    )


def test_handles_empty_input(spark):
    assert OrderMinHash().with_fingerprints(documents(spark, [])).collect() == []
