"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from fleetgauge.definitions import definition_of
from fleetgauge.llm import jaccard, shingles
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from fleetgauge.llm.queries import jaccard_groups
from tests.comparison import assert_matches_sql
from tests.llm.support import documents, sort_rows, make_edge_case_rows, generate_prose
from tests.support import create_df, collect_sorted_rows


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(sets, threshold_percent=75):
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]


def reference_components(rows, similarity=SimilarityConfig()):
    sets = {
        doc_id: shingle_set(text, similarity.shingle_words) for doc_id, text in rows
    }
    roots = {doc_id: doc_id for doc_id in sets}
    for a, b, _ in reference_similar_pairs(sets, similarity.percent):
        low, high = sorted([roots[a], roots[b]])
        if low != high:
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sorted(sets)]


def make_near_duplicate_corpus(size=250):
    """Build a corpus by repeatedly copying and editing texts, so many pairs are near the threshold."""
    rng = Random(1)
    shared_suffix = generate_prose(40, 99).split()
    texts = [
        generate_prose(rng.randrange(3, 120), n).split() + shared_suffix * (n % 2)
        for n in range(12)
    ]
    while len(texts) < size:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            start = rng.randrange(len(words) + 1)
            inserted = rng.choices("ABCabc", k=rng.randrange(3))
            words[start : start + rng.randrange(3)] = inserted
        texts.append(words)
    return list(zip(rng.sample(range(-500, 500), size), map(" ".join, texts)))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, 90, orders=1)]
)
def test_groups_match_reference_with_multiple_shards_and_hot_shingles(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(shingles, "_SHINGLES_PER_SHARD", 2000)
    monkeypatch.setattr(shingles, "_MIN_HOT_REPEATS", 40)
    rows = make_near_duplicate_corpus()
    groups_df = find_near_duplicate_groups(documents(spark, rows), similarity)
    assert collect_sorted_rows(groups_df) == reference_components(rows, similarity)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(make_near_duplicate_corpus(120))
    class_ids = {}
    expected_members = [
        (n, class_ids.setdefault(frozenset(shingle_set(text)), n))
        for n, text in rows
        if text
    ]
    pairs_df, members_df = find_similar_pairs(documents(spark, rows))
    assert collect_sorted_rows(pairs_df) == reference_similar_pairs(
        {doc_id: doc_shingles for doc_shingles, doc_id in class_ids.items()}
    )
    assert (
        collect_sorted_rows(members_df.filter("n_shingles > 0"), "doc_id", "class_id")
        == expected_members
    )


def test_handles_edge_case_rows_and_exact_threshold(spark):
    letters = "a b c d e f g h"
    texts = [
        letters,
        letters[:-2].upper(),
        letters[:-6],
        "one two",
        "ONE\ttwo",
        "É",
        "é",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 10), (20, generate_prose(59_000))]
    text_by_id = dict(row for row in sort_rows(rows) if row[0] is not None)
    expected = [
        (None, 0, None),
        (None, 26, None),
        *reference_components(text_by_id.items()),
    ]
    assert (
        collect_sorted_rows(find_near_duplicate_groups(documents(spark, rows)))
        == expected
    )
    assert {(11, 3, 10), (12, 1, 12), (14, 1, 13), (16, 1, 16)} < set(expected)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verified

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    text = generate_prose(80)
    docs_df = documents(spark, [(n, f"{text} own-{n}") for n in range(3000)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,)]
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sum(candidate_counts) < 2 * 3000


@pytest.mark.parametrize(
    ("shards", "loads"), [(2, [1, 1]), (9, [3, 3, 3]), (7, [1, 2, 2, 2])]
)
def test_distributes_shards_evenly_in_one_shuffle(spark, shards, loads):
    shards_df = create_df(spark, [(n,) for n in range(shards)], "shard int")
    grouped = shingles._distribute_round_robin(shards_df, shards).groupBy("shard")
    result_df = grouped.applyInArrow(lambda shard: shard, "shard int")
    partition_ids = collect_sorted_rows(result_df.selectExpr("spark_partition_id()"))
    assert sorted(Counter(partition_ids).values()) == loads


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_chain_forms_one_connected_component(spark):
    nodes = Random(2).sample(range(40), 40)
    edges_df = create_df(
        spark, [*pairwise(nodes), (50, 51), (51, 50), (60, 60)], "a bigint, b bigint"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        *[(n, 0) for n in range(1, 40)],
        (51, 50),
    ]


def test_query_matches_sql_definition(spark, medium_dir):
    assert_matches_sql(
        jaccard_groups(spark, medium_dir), definition_of(jaccard_groups), medium_dir
    )
