"""Test streaming Viterbi against the SentencePiece library and brute-force segmentation."""

from __future__ import annotations

from itertools import cycle, islice
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fleetgauge.llm.encoders import read_tokenizer_file
from fleetgauge.llm.queries import PIECE_MODEL, piece_ids
from fleetgauge.llm.sentence_pieces import PieceModel, SentencePieces
from fleetgauge.llm.viterbi import StreamingViterbi
from fleetgauge.sources.dataset import Dataset
from tests.llm.support import documents, make_edge_case_rows, generate_prose
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL))


def make_edge_case_texts():
    rng = Random(4)
    fragments = [*"aeinst.-=é漢🌡\U00013000▁\n\t", " ", "   ", " the", "<s>"]
    runs = [character * length for character in " a=" for length in (*range(40), 3000)]
    return [
        *runs,
        *["".join(rng.choices(fragments, k=60)) for _ in range(1000)],
        generate_prose(3000),
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(-9, -1)),
    st.text("abc", max_size=13),
)
def test_viterbi_finds_highest_scoring_segmentation(scores, text):
    def iter_path_scores(suffix):
        if not suffix:
            yield 0
        for n in range(1, len(suffix) + 1):
            if n == 1 or suffix[:n] in scores:
                yield from (
                    scores.get(suffix[:n], -20) + total
                    for total in iter_path_scores(suffix[n:])
                )

    pieces = list(
        StreamingViterbi(scores, by_merges=False, unknown_score=-20).segment(text)
    )
    assert "".join(pieces) == text
    assert sum(scores.get(piece, -20) for piece in pieces) == max(
        iter_path_scores(text)
    )


@pytest.mark.parametrize("by_merges", [False, True])
def test_viterbi_emits_pieces_incrementally(by_merges):
    viterbi = StreamingViterbi(
        {"ab": -1, "abc": -2, "ca": -9}, by_merges, unknown_score=-20
    )
    assert list(islice(viterbi.segment(cycle("abc")), 500)) == ["abc"] * 500


def test_bpe_model_matches_sentencepiece(library):
    model = PieceModel(read_tokenizer_file(PIECE_MODEL))
    texts = make_edge_case_texts()
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_unigram_model_matches_sentencepiece():
    # Synthetic vocabulary with no byte pieces and one piece that spans two words.
    proto = sentencepiece_model_pb2.ModelProto()
    rng = Random(6)
    proto.pieces.add(piece="<unk>", type=proto.SentencePiece.UNKNOWN)
    for piece in "▁ a e i n s t h ▁t he ▁the in st at ai sta s▁the".split():
        proto.pieces.add(piece=piece, score=-rng.uniform(1, 5))
    model_bytes = proto.SerializeToString()
    texts = make_edge_case_texts()
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert PieceModel(model_bytes).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip_through_encoding(spark, library):
    tokenizer = SentencePieces(spark, PIECE_MODEL)
    rows = [*make_edge_case_rows(), (9, "漢字" * 20_000)]
    encoded_df = tokenizer.with_token_ids(documents(spark, rows))
    actual = collect_sorted_rows(
        encoded_df.select("text", "token_ids", tokenizer.decode("token_ids"))
    )
    assert len(actual) == len(rows)
    assert all(
        (ids, decoded) == (library.encode(text or ""), text or "")
        for text, ids, decoded in actual
    )
    assert tokenizer.with_token_ids(documents(spark, [])).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [None, [], [1, *word_ids, 2], [invalid_byte_id], [None], [10**6]]
    ids_df = create_df(spark, list(enumerate(id_lists)), "n int, ids array<int>")
    actual = collect_sorted_rows(
        ids_df.select("n", SentencePieces(spark, PIECE_MODEL).decode("ids"))
    )
    assert [text for _, text in actual] == ["", "", "word", "�", " ⁇ ", " ⁇ "]


def test_query_encodes_every_document(spark, small_dir, library):
    rows = collect_sorted_rows(
        Dataset(spark, small_dir).table("documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, ids := library.encode(text), True, len(ids)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(piece_ids(spark, small_dir)) == expected
