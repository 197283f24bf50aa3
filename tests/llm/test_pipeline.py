"""Test that each pipeline stage removes exactly the injected documents it targets."""

from __future__ import annotations

import corpus_pipeline
from fleetgauge.sources.workspace import write_table
from tests.llm.support import documents, make_edge_case_rows, generate_prose
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def write_corpus(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean_docs = {n: generate_prose(150, n) for n in range(100)}
    # In stage order: deliberately corrupted text, exact duplicates, near duplicates.
    injected_by_stage = [
        {n: " | ".join(generate_prose(150, n).split()) for n in range(100, 160)},
        {n + 200: clean_docs[n].replace(" ", "\n") for n in range(10)},
        {n + 300: f"{clean_docs[n]} and more" for n in range(5, 15)},
    ]
    rows = [row for docs in (clean_docs, *injected_by_stage) for row in docs.items()]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n < 100)) for n in range(160)]
    )

    docs_df, remaining_ids = documents(spark, rows), set(dict(rows))
    for (_, stage), injected_docs in zip(corpus_pipeline.STAGES, injected_by_stage):
        filtered_df, remaining_ids = write_table(
            stage(spark, docs_df, data_dir)
        ), remaining_ids - set(injected_docs)
        assert collect_sorted_rows(filtered_df, "doc_id") == [
            (n,) for n in sorted(remaining_ids)
        ]
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id") == [
        (n,) for n in clean_docs
    ]


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, make_edge_case_rows(), [(None, 1), (0, None)]
    )
    first_pieces_df = corpus_pipeline.run(spark, data_dir).filter("piece = 0")
    assert collect_sorted_rows(first_pieces_df, "doc_id") == [
        (n,) for n in (-(2**63), 2, 3, 4, 5, 50, 2**63 - 1)
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
