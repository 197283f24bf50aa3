"""Test the quality classifier, including its accuracy on held-out data."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.quality import QualityModel, TrainingConfig, train
from fleetgauge.llm.queries import quality_scores
from fleetgauge.sources.dataset import Dataset
from tests.llm.support import documents, make_edge_case_rows, generate_prose
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_corrupted_text(seed):
    """Generate low-quality text: uppercase with "!!", pipe-delimited or a single repeated word."""
    words = generate_prose(60, seed).split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * 60][seed % 3]


def make_corpus(doc_ids):
    return [
        (n, generate_prose(60, n) if n % 2 else make_corrupted_text(n)) for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [*[(n, n % 2) for n in range(400)], (1, 1), (2, None), (None, 0)]
    config = TrainingConfig(max_examples=300, examples_per_shard=100)
    docs_df = documents(
        spark, [*make_corpus(range(400)), *make_corpus(range(9)), (None, None)]
    )
    return train(docs_df, create_df(spark, labels, LABELS_SCHEMA), training=config)


def test_filters_unseen_low_quality_documents_and_preserves_schema(spark, model):
    docs_df = documents(spark, make_corpus(range(1000, 1200)))
    filtered_df = model.keep_good(docs_df)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(1001, 1200, 2)
    ]
    assert filtered_df.dtypes == docs_df.dtypes


def test_score_depends_only_on_full_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (8, generate_prose(5000)),
        (9, generate_prose(5000) + make_corrupted_text(0) * 1000),
    ]
    scored_rows = collect_sorted_rows(
        documents(spark, rows).select("text", model.score("text"))
    )
    assert len(scored_rows) == len(rows)
    assert len(set(scored_rows)) == len(scores := dict(scored_rows))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""]
    assert scores[rows[-1][1]] < 0.5 < scores[rows[-2][1]]


def test_model_round_trips_through_dataframe(spark, model):
    assert np.array_equal(
        QualityModel.from_frame(model.to_frame(spark)).weights, model.weights
    )


def test_model_without_training_examples_keeps_all_documents(spark):
    untrained_model = train(documents(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert (
        untrained_model.keep_good(documents(spark, make_corpus(range(4)))).count() == 4
    )
    assert untrained_model.keep_good(documents(spark, [])).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    dataset = Dataset(spark, medium_dir)
    scores_df = quality_scores(spark, medium_dir)
    labels_df = dataset.table("labels")
    predictions = collect_sorted_rows(
        scores_df.join(labels_df, "doc_id"),
        "doc_id",
        "held_out",
        "quality",
        "predicted",
    )
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, held_out, _, _ in predictions
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row[3] == label for row in predictions if row[1] and row[2] == label]
            )
            >= 0.9
        )

    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    dataset.table("documents").write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)
