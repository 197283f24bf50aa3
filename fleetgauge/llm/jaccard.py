"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

If two sets meet the similarity threshold, their *prefixes* (first few tokens) overlap under any
global token ordering. Candidate pairs are generated from the rarest-first ordering, and must also
share a prefix token under every other ordering before they are verified (Rong et al., 2013).

Each document is represented by its set of distinct word shingles, after lower-casing A-Z and
splitting on ASCII whitespace. A text shorter than the shingle width yields one shingle. A text that
is null or has no words yields an empty set. Empty sets and rows with a null id never match. For
duplicate ids, the maximum text value is used. Ids are integers, and other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import shingles
from fleetgauge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    splitmix64,
    find_run_offsets,
    offsets_to_run_ids,
)
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.frames import (
    bitmap_slot,
    deduplicate_by_id,
    split_by_bitmap,
    salted_inner_join,
    text_or_empty,
    with_group_aggregates,
)
from fleetgauge.llm.shingles import flatten_column
from fleetgauge.sources.workspace import scratch_scope, write_table

# A bucket with at most this many sets outside its largest component is resolved in one pass.
_SMALL_OUTSIDER_COUNT = 8
_KIND_BITS = 8

_SETS_SCHEMA = (
    "node bigint, size bigint, tokens array<bigint>, weights array<bigint>, "
    "prefixes array<array<bigint>>, rests array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Two sets match if ``100 * intersection >= percent * union``. ``orders`` is the number of token
    orderings used for prefix filtering, and affects only performance.
    """

    shingle_words: int = 5
    percent: int = 75
    orders: int = 3

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.orders) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and orders must be positive, and percent 1 to 100"
            )

    def is_reached(self, overlap: Column, size: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for sets of ``size`` and ``other_size``."""
        return 100 * overlap >= self.percent * (size + F.col("other_size") - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``.

    ``component_id`` is the minimum id in the document's connected component, or null for a null id.
    Documents already known to be connected are not compared, so the cost of a near-duplicate group
    is linear in its size.
    """
    with scratch_scope(docs.sparkSession) as output_path:
        members, sets = _distinct_sets(docs, similarity)
        labels = _label_components(sets, similarity)
        labelled = with_group_aggregates(
            members.join(labels, "node", "left"),
            ["digest"],
            "node",
            F.min(F.coalesce("component", "node")).alias("least"),
        )
        return write_table(_label_documents(labelled, "component_id"), output_path)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each group and all null-id rows, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = find_near_duplicate_groups(docs, similarity).filter(
        "doc_id != component_id"
    )
    rows = docs.select(F.struct("*"), F.col("doc_id").cast("long")).toDF(
        "row", "doc_id"
    )
    # Prefilter with a bitmap so that only likely duplicates are shuffled for the anti join.
    slot = bitmap_slot("doc_id")
    candidates, non_candidates = split_by_bitmap(
        rows.select("*", slot), duplicates.select(slot)
    )
    return (
        candidates.join(duplicates, "doc_id", "left_anti")
        .unionByName(non_candidates)
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct sets, and group documents with equal sets into classes.

    Returns (``class_id``, ``other_class_id``, ``jaccard``) with the smaller id first, and
    (``doc_id``, ``n_shingles``, ``class_id``). The number of pairs can be quadratic in the group
    size; :func:`find_near_duplicate_groups` finds the groups without enumerating every pair.
    """
    with scratch_scope(docs.sparkSession) as output_path:
        members, sets = _distinct_sets(docs, similarity)
        postings = _build_postings(sets).withColumn("component", F.col("node"))
        candidates = _generate_candidate_pairs(postings, postings, similarity).filter(
            "node < other_node"
        )
        pairs = _verified(write_table(candidates), sets, similarity).selectExpr(
            "node AS class_id",
            "other_node AS other_class_id",
            "overlap / (size + other_size - overlap) AS jaccard",
        )
        classes = with_group_aggregates(
            members, ["digest"], "node", F.min("node").alias("least")
        )
        classes = _label_documents(classes, "class_id")
        return write_table(pairs, f"{output_path}/links"), write_table(
            classes, f"{output_path}/classes"
        )


def _label_documents(members: DataFrame, name: str) -> DataFrame:
    label_expr = f"if(size > 0 AND node IS NOT NULL, least, node) AS {name}"
    return members.selectExpr("node AS doc_id", "size AS n_shingles", label_expr)


def _distinct_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every set's size and digest, and the distinct sets with enough overlap to match."""
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty("text")).toDF(
        "node", "text"
    )
    texts = deduplicate_by_id(texts, "node")
    width = similarity.shingle_words
    stats = write_table(shingles.census(texts, width))
    members = stats.select("node", "size", "digest")
    n_shards = shingles.shard_count(stats)

    has_id = F.col("node").isNotNull()
    representatives = (
        members.filter(has_id)
        .groupBy("digest", "size")
        .agg(F.min("node").alias("node"))
    )
    sizes = shingles.sizes_by_shard(representatives, n_shards).groupBy("shard")
    tokens = shingles.shared_tokens(
        texts.filter(has_id), stats, width, n_shards
    ).groupBy("shard")

    def build_shard_sets(shard_tokens: pa.Table, shard_sizes: pa.Table) -> pa.Table:
        return _with_prefixes(shard_tokens, shard_sizes, similarity)

    sets = tokens.cogroup(sizes).applyInArrow(build_shard_sets, _SETS_SCHEMA)
    return members, write_table(sets.filter(F.size("rests") > 0))


def _with_prefixes(
    tokens: pa.Table, sizes: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Build one row per set, with its prefix under each token ordering.

    ``rests`` holds the suffix weight of each token in the first prefix: the total weight from that
    token to the end of the set. Unshared shingles sort first in every ordering, so they count
    towards the prefix length but are not stored in the prefix.
    """

    def flatten_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {name: flatten_column(shard, name) for name in shard.column_names[1:]}
        )

    table = (
        flatten_shard(tokens)
        .group_by(["node", "frequency", "token"], use_threads=False)
        .aggregate([("weight", "sum")])
        .join(flatten_shard(sizes), "node", join_type="inner", use_threads=False)
        .sort_by([(name, "ascending") for name in ("node", "frequency", "token")])
    )
    node, size, token, weight = (
        table[name].to_numpy() for name in ("node", "size", "token", "weight_sum")
    )
    offsets = find_run_offsets(node)

    def compute_prefixes(order: np.ndarray) -> tuple[pa.Array, pa.Array]:
        cum_weight = lengths_to_offsets(weight[order])
        suffix_weight = (
            cum_weight[offsets[1:]][offsets_to_run_ids(offsets)] - cum_weight[:-1]
        )
        in_prefix = 100 * suffix_weight >= similarity.percent * size
        prefix_offsets = lengths_to_offsets(in_prefix)[offsets]
        return to_list_array(prefix_offsets, token[order][in_prefix]), to_list_array(
            prefix_offsets, suffix_weight[in_prefix]
        )

    rarest_first, suffix_weights = compute_prefixes(np.arange(len(node)))
    hash_ordered = [
        compute_prefixes(np.lexsort((splitmix64(token + seed), node)))[0]
        for seed in range(1, similarity.orders)
    ]
    indices_by_set = (
        np.arange(similarity.orders * len(suffix_weights))
        .reshape(similarity.orders, -1)
        .T.ravel()
    )
    prefixes = pa.concat_arrays([rarest_first, *hash_ordered]).take(indices_by_set)
    return pa.table(
        {
            "node": node[offsets[:-1]],
            "size": size[offsets[:-1]],
            "tokens": to_list_array(offsets, token),
            "weights": to_list_array(offsets, weight),
            "prefixes": to_list_array(
                np.arange(len(offsets)) * similarity.orders, prefixes
            ),
            "rests": suffix_weights,
        }
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Explode each set's first prefix into one row per token. A token's rows form its *bucket*."""
    entries = F.arrays_zip(F.col("prefixes")[0], "rests")
    return sets.select("node", "size", F.inline(entries).alias("token", "rest"))


def _label_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller id.

    Each pass picks a few *probes* per bucket, compares them with the bucket's sets in other
    components, and removes them from the bucket. A bucket is resolved once its remaining sets all
    belong to one component. The number of probes grows with each pass, so no edge between
    components is missed.
    """
    postings = _build_postings(sets)
    labels = (
        sets.sparkSession.range(0).selectExpr("id AS node", "id AS component").limit(0)
    )
    for iteration in count(1):
        quota = _SMALL_OUTSIDER_COUNT**iteration
        postings = postings.join(labels, "node", "left")
        postings = postings.withColumn("component", F.coalesce("component", "node"))
        postings = write_table(_with_probes(postings, quota))
        if postings.isEmpty():
            break
        candidates = write_table(
            _generate_candidate_pairs(postings, postings.filter("is_probe"), similarity)
        )
        edges = _verified(candidates, sets, similarity)
        edges = write_table(edges.select("component", "other_component"))
        if not edges.isEmpty():
            labels = connected_components(labels.union(edges))
        postings = postings.filter(~F.col("is_probe") & (F.col("outsiders") > quota))
        postings = postings.select("node", "size", "token", "rest")
    return labels


def _with_probes(postings: DataFrame, quota: int) -> DataFrame:
    """Return the postings of unresolved buckets, with ``outsiders`` and ``is_probe`` columns.

    ``outsiders`` counts the sets outside the bucket's largest component. If there are at most
    ``quota``, all of them are probes. Otherwise, the first pass picks the set with the largest
    shared fraction (``rest / size``), and later passes sample about ``quota`` sets.
    """
    best_hub = F.min(F.struct((F.col("size") / F.col("rest")).alias("oddness"), "node"))
    buckets = (
        postings.groupBy("token", "component")
        .agg(F.count("*").alias("sets"), best_hub.alias("hub"))
        .groupBy("token")
        .agg(
            (F.sum("sets") - F.max("sets")).alias("outsiders"),
            F.max(F.struct("sets", "component"))["component"].alias("largest"),
            F.min(F.struct("sets", "hub"))["hub"]["node"].alias("hub"),
        )
        .filter("outsiders > 0")
    )
    hash_fraction = F.pmod(F.xxhash64("node", F.lit(quota)), F.lit(2**40)) / 2**40
    is_sampled = (F.col("outsiders") <= quota) | (
        hash_fraction * F.col("outsiders") < quota - _SMALL_OUTSIDER_COUNT
    )
    is_probe = F.expr("node = hub") | (F.expr("component != largest") & is_sampled)
    return salted_inner_join(postings, buckets, ["token"], "node").withColumn(
        "is_probe", is_probe
    )


def _add_other_prefix(df: DataFrame, *excluded_cols: str) -> DataFrame:
    return df.toDF(
        *[name if name in excluded_cols else f"other_{name}" for name in df.columns]
    )


def _generate_candidate_pairs(
    postings: DataFrame, probes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs in the same bucket whose suffix weights are large enough to meet the threshold.

    This positional filter depends only on ``size`` and ``rest``, which make up a posting's
    ``kind``. Each probe first selects the compatible kinds in its bucket and uses them as a join
    key, so it is never joined to postings of other kinds.
    """
    # Round size down and rest up to limit the distinct kinds per bucket without losing any matches.
    step = F.expr(f"shiftleft(1L, greatest(length(bin(size)) - {_KIND_BITS}, 0))")
    size, suffix_weight = F.col("size"), F.col("rest")
    kind = F.struct(
        (size - size % step).alias("size"),
        (suffix_weight + F.pmod(-suffix_weight, step)).alias("rest"),
    )

    def can_match(posting: Column) -> Column:
        return similarity.is_reached(
            F.least(posting["rest"], "other_rest"), posting["size"]
        )

    kinds = postings.groupBy("token").agg(F.collect_set(kind).alias("kinds"))
    probes = _add_other_prefix(probes, "token").join(kinds, "token")
    probes = probes.withColumn("kind", F.explode(F.filter("kinds", can_match))).drop(
        "kinds"
    )
    return (
        salted_inner_join(
            postings.withColumn("kind", kind), probes, ["token", "kind"], "node"
        )
        .filter("component != other_component")
        .filter(can_match(F.struct(size, suffix_weight)))
        .select("node", "component", "other_node", "other_component")
        .distinct()
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply the remaining prefix filters and return the matching pairs with their ``overlap``."""
    sets = sets.drop("rests")
    pairs = salted_inner_join(
        candidates, _add_other_prefix(sets.drop("weights")), ["other_node"], "node"
    )
    pairs = pairs.join(sets, "node")
    for order in range(1, similarity.orders):
        pairs = pairs.filter(
            f"arrays_overlap(prefixes[{order}], other_prefixes[{order}])"
        )
    overlap = F.arrow_udf(_compute_overlap_weights, "bigint")(
        "tokens", "weights", "other_tokens"
    )
    pairs = pairs.withColumn("overlap", overlap)
    return pairs.filter(similarity.is_reached(F.col("overlap"), F.col("size")))


def _compute_overlap_weights(
    tokens: pa.Array, weights: pa.Array, other_tokens: pa.Array
) -> pa.Array:
    """Return the total weight of the tokens in each pair's intersection."""

    def build_pair_token_keys(token_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
        return (
            splitmix64(token_lists.flatten().to_numpy()).view(np.int64)
            + offsets_to_run_ids(offsets),
            offsets,
        )

    keys, offsets = build_pair_token_keys(tokens)
    is_shared = pc.is_in(keys, pa.array(build_pair_token_keys(other_tokens)[0]))
    shared_weights = weights.flatten().to_numpy() * is_shared.to_numpy(
        zero_copy_only=False
    )
    return pa.array(np.diff(lengths_to_offsets(shared_weights)[offsets]))
