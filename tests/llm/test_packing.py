"""Test that sequence packing preserves all tokens in order and leaves little unused capacity."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetgauge.llm.encoders import read_tokenizer_file
from fleetgauge.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_sequences,
)
from fleetgauge.llm.queries import WORD_TOKENIZER, packed_pieces
from fleetgauge.sources.dataset import Dataset
from tests.llm.support import documents, sort_rows, make_edge_case_rows
from tests.support import create_df, collect_sorted_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(WORD_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return sort_rows(pieces)


def get_sequence_fill(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return sequence_lengths


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_bitset_best_fit_matches_linear_scan(limit):
    rng = Random(limit)
    bins = OpenBins(100, limit)
    free_space = {}
    num_bins = 0
    for _ in range(2000):
        length = rng.randint(1, 100)
        bin_id = min(
            (n for n in reversed(free_space) if free_space[n] >= length),
            key=free_space.get,
            default=num_bins,
        )
        num_bins = max(num_bins, bin_id + 1)
        remaining = free_space.pop(bin_id, 100)
        assert bins.place(length) == (bin_id, 100 - remaining)
        if remaining > length:
            if len(free_space) == limit:
                del free_space[min(reversed(free_space), key=free_space.get)]
            free_space[bin_id] = remaining - length


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [*make_edge_case_rows(20_000), *[(n, "a " * n) for n in (62, 63, 64, 127)]]
    packed_df = pack_sequences(
        tokenize_and_split(documents(spark, rows), WORD_TOKENIZER, 64), 64, open_bins=16
    )
    assert collect_sorted_rows(
        packed_df, *PIECE_COLUMNS, "token_ids"
    ) == reference_pieces(rows, 64)
    sequence_lengths = get_sequence_fill(packed_df, 64)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == sequence_lengths
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "token_ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


@pytest.mark.parametrize("has_ids", [True, False])
def test_parallel_packing_is_dense_and_independent_of_input_partitioning(
    spark, has_ids
):
    rng = Random(5)
    lengths = [min(int(rng.lognormvariate(6.4, 0.9)) + 1, 2048) for _ in range(20_000)]
    rows = [
        (n if has_ids else None, 0, size, "extra", "extra")
        for n, size in enumerate(lengths)
    ]
    pieces_df = create_df(
        spark, rows, "doc_id long, piece int, length long, lot string, offset string"
    )
    packed_df = pack_sequences(pieces_df, open_bins=1024)
    assert len(get_sequence_fill(packed_df, 2048)) <= 1.003 * sum(lengths) / 2048
    assert not has_ids or collect_sorted_rows(
        pack_sequences(pieces_df.repartition(5), open_bins=1024)
    ) == collect_sorted_rows(packed_df)


def test_handles_empty_input(spark):
    assert (
        pack_sequences(
            tokenize_and_split(documents(spark, []), WORD_TOKENIZER)
        ).collect()
        == []
    )


def test_query_produces_near_optimal_sequence_count(spark, medium_dir):
    rows = collect_sorted_rows(
        Dataset(spark, medium_dir).table("documents"), "doc_id", "text"
    )
    packed_df = packed_pieces(spark, medium_dir)
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_pieces(rows, 2048)
    ]
    assert collect_sorted_rows(packed_df, *PIECE_COLUMNS, "ids_crc32") == expected
    sequence_lengths = get_sequence_fill(packed_df, 2048)
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2048) + 1
