"""A common interface for Hugging Face (``.json``) and SentencePiece (``.model``) tokenizers.

Token ids match the underlying library's, without BOS, EOS or padding tokens and without truncation.
Special token strings inside a text get the library's default handling.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetgauge.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
)

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_MEMO_BYTES = 96 * 2**20
_WORDS_PER_CALL = 4096
# Upper bound on the lookahead of any public tokenizer's split pattern or normaliser.
_LOOKAHEAD_CHARS = 8


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file on the driver. Bare filenames resolve against ``TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_bytes()


def make_encoder_getter(
    spark: SparkSession, path: str
) -> Callable[[], JsonEncoder | SentencePieceEncoder]:
    """Return a getter that gives tasks their worker's cached encoder for a tokenizer file."""
    encoder_cls = {".json": JsonEncoder, ".model": SentencePieceEncoder}.get(
        Path(path).suffix
    )
    if encoder_cls is None:
        raise ValueError(f"a tokenizer file must end in .json or .model: {path}")
    return cache_per_worker(spark, encoder_cls, read_tokenizer_file(path))


class WordEncodingCache:
    """Caches token ids per distinct word, for tokenizers that encode words independently.

    When full, the cache evicts its newer half, because frequent words tend to appear early.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: TokenizedTexts) -> pa.ListArray:
        """Return the token ids of each text."""
        ids_per_word = self._ids_of(words.vocabulary.cast(pa.string())).take(
            words.codes
        )
        return to_list_array(
            lengths_to_offsets(ids_per_word.value_lengths())[words.bounds],
            ids_per_word.flatten(),
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )

        misses = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_id_batches = [
            pa.array(
                self._encode(misses[i : i + _WORDS_PER_CALL].to_pylist()),
                self._ids.type,
            )
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *new_id_batches])
        return self._ids.take(cache_indices)


class JsonEncoder:
    """Wraps a tokenizer that pre-tokenizes left to right and encodes each pre-token separately."""

    def __init__(self, model: bytes) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._specials = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._memo = (
            WordEncodingCache(self._encode_each)
            if self._discards_white_space()
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._memo:
            return self._memo.encode(TokenizedTexts.of(texts))
        return pa.array(self._encode_each(texts.to_pylist()), pa.list_(pa.int32()))

    def stable_boundaries(self, chunk: str) -> tuple[int, dict[int, int]]:
        """Return a chunk's token count and a map from stable boundary offsets to token indices.

        Stable boundaries are pre-token starts: once two scans start a pre-token at the same offset,
        they agree from there on. Excludes the first start, starts within a character and its
        combining marks, and starts that could shift depending on the text after the chunk.
        """
        encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
        spans = encoding.offsets
        word_ids = encoding.word_ids
        safe_end = (
            len(chunk) - max(map(len, self._specials), default=0) - _LOOKAHEAD_CHARS
        )
        boundaries = [
            (spans[i][0], i)
            for i in (np.flatnonzero(np.diff(word_ids)) + 1).tolist()
            if spans[i - 1][1] <= spans[i][0] < safe_end
            and not unicodedata.category(chunk[spans[i][0]]).startswith("M")
        ]
        return len(spans), dict(boundaries[:-2])

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _discards_white_space(self) -> bool:
        """Return whether all ASCII whitespace ends a pre-token and has no other effect on ids."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        whitespace = " \t\n\v\f\r"
        if pre_tokenizer is None or set(whitespace) & set("".join(self._specials)):
            return False
        probes = [f"{char}a{char}a{char}" for char in whitespace]
        baseline_ids, *probe_ids = self._encode_each(["a", *probes])
        is_split = all(
            len(pre_tokenizer.pre_tokenize_str(probe)) == 2 for probe in probes
        )
        return is_split and all(ids == 2 * baseline_ids for ids in probe_ids)


class SentencePieceEncoder:
    """Wraps a SentencePiece model using the ``sentencepiece`` library."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self._processor.id_to_piece, range(len(self._processor)))
        self._has_boundaries = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return pa.array(
            map(self._processor.encode, texts.to_pylist()), pa.list_(pa.int32())
        )

    def stable_boundaries(self, chunk: str) -> tuple[int, dict[int, int]]:
        """Return a chunk's token count and a map from stable boundary offsets to token indices.

        Stable boundaries are word ends, provided that no vocabulary piece can span a word boundary.
        """
        encoding = self._processor.encode_as_offset_mapping(chunk)
        pieces = encoding["pieces"]
        spans = encoding["offsets"]
        boundaries = {
            spans[i][0]: i
            for i in range(1, len(pieces) if self._has_boundaries else 0)
            if pieces[i].startswith(SPACE_MARK)
            and not pieces[i - 1].endswith(SPACE_MARK)
        }
        return len(pieces), boundaries
