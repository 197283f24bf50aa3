"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. Every stage but the last filters rows and preserves the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm import exact_dedup, jaccard
from fleetgauge.llm.queries import build_packing_manifest, train_quality_model
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.workspace import scratch_scope, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's labelled documents.

    Each row is scored on its own text, with null treated as empty. Without labels, keep all rows.
    """
    return train_quality_model(spark, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, treating null and blank texts as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, with one row per id.

    Rows with no words or no id are never treated as duplicates and are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into sequences. Null or empty text counts as one token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = Dataset(spark, sf_dir).table("documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as outer_scope:
        for _, stage in filter_stages:
            docs = write_table(stage(spark, docs, sf_dir))
        return write_table(final_stage(spark, docs, sf_dir), outer_scope)
