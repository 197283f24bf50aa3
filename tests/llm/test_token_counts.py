"""Test token counts against the reference tokenizer libraries run on unchunked text."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetgauge.llm import encoders
from fleetgauge.llm.encoders import JsonEncoder, read_tokenizer_file
from fleetgauge.llm.queries import PIECE_MODEL, WORD_TOKENIZER, token_counts
from fleetgauge.llm.token_counts import count_tokens
from fleetgauge.sources.dataset import Dataset
from tests.llm.support import documents, sort_rows, make_edge_case_rows, generate_prose
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"ab1'.<|>İ漢🌡̣́가▁\x1c\x85  \n\t\v",
    *["  ", "'s", "'re", "ll", " the", "<|endoftext|>", "<|startoftext|>"],
]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_proto=read_tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def make_edge_case_texts(num_texts, fragments_per_text):
    rng = Random(3)
    return [
        "".join(rng.choices(FRAGMENTS, k=fragments_per_text)) for _ in range(num_texts)
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json", PIECE_MODEL])
def test_chunked_counts_match_reference_tokenizer(spark, name):
    wide_overlap_texts = [
        f"{generate_prose(200)} {run} {generate_prose(200)}"
        for run in ("ab" * 999, " " * 400)
    ]
    chunk_boundary_texts = [
        generate_prose(99)[:length] for length in (127, 128, 129, 191, 192, 193)
    ]
    texts = [
        *make_edge_case_texts(60, 500),
        *wide_overlap_texts,
        *chunk_boundary_texts,
        "é" * 100,
    ]
    rows = [*make_edge_case_rows(20_000), *enumerate(texts, 100)]
    encode = load_reference_encoder(name)
    counts_df = count_tokens(
        documents(spark, rows), name, chunk_chars=64, overlap_chars=64
    )
    assert collect_sorted_rows(counts_df) == sort_rows(
        [
            (doc_id, len((text or "").encode()), len(encode(text or "")))
            for doc_id, text in rows
        ]
    )


def test_per_word_encoding_matches_reference_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(encoders, "_MEMO_BYTES", 5000)
    encoder = JsonEncoder(read_tokenizer_file(WORD_TOKENIZER))
    reference_encode = load_reference_encoder(WORD_TOKENIZER)
    texts = make_edge_case_texts(2000, 12)
    for start in range(0, len(texts), 100):
        batch = texts[start : start + 100]
        assert encoder.encode(pa.array(batch)).to_pylist() == list(
            map(reference_encode, batch)
        )


def test_handles_empty_input(spark):
    assert count_tokens(documents(spark, []), WORD_TOKENIZER).collect() == []


def test_query_counts_tokens_for_every_document(spark, medium_dir):
    encode = load_reference_encoder(WORD_TOKENIZER)
    rows = collect_sorted_rows(
        Dataset(spark, medium_dir).table("documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert collect_sorted_rows(token_counts(spark, medium_dir)) == [
        (*row, row[2] > 2048) for row in expected
    ]
