"""Column functions for SentencePiece encoding and decoding, using streaming Viterbi segmentation.

The SentencePiece library is only used to read the model file and normalise text. All paths converge
at any character boundary that no piece spans, such as the end of a word. Text is split into
segments at those boundaries, and each distinct segment is encoded once and cached.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fleetgauge.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    sliced_udf,
)
from fleetgauge.llm.encoders import SPACE_MARK, WordEncodingCache, read_tokenizer_file
from fleetgauge.llm.frames import text_or_empty
from fleetgauge.llm.viterbi import StreamingViterbi

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10
# Hash width for character-pair lookups. A collision only skips a possible split.
_PAIR_BITS = 22


class SentencePieces:
    """Column functions for the unigram or BPE model at ``path`` (no user-defined pieces)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._model = cache_per_worker(spark, PieceModel, read_tokenizer_file(path))

    def with_token_ids(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``token_ids`` column by encoding ``text``."""
        return docs.withColumn("token_ids", self.encode("text"))

    def encode(self, text: str | Column) -> Column:
        """Encode the full text without BOS or EOS tokens. Null or empty text yields no IDs."""
        encode_udf = sliced_udf(lambda texts: self._model().encode(texts), "array<int>")
        return encode_udf(text_or_empty(text))

    def encode_and_verify(self, text: str | Column) -> Column:
        """Return a struct of ``token_ids`` and ``round_trips``, true if they decode to the text."""

        def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
            ids = self._model().encode(texts)
            round_trips = pc.equal(self._model().decode(ids), texts)
            return pa.StructArray.from_arrays(
                [ids, round_trips], ["token_ids", "round_trips"]
            )

        return sliced_udf(
            encode_and_verify_batch, "token_ids array<int>, round_trips boolean"
        )(text_or_empty(text))

    def decode(self, ids: str | Column) -> Column:
        """Decode token IDs to normalised text. A literal U+2581 becomes a space.

        A null array decodes to an empty string. Control IDs are dropped, null and out-of-range IDs
        decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return sliced_udf(lambda id_lists: self._model().decode(id_lists), "string")(
            ids
        )


class PieceModel:
    """Worker-side SentencePiece model that encodes and decodes Arrow arrays."""

    def __init__(self, model_bytes: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        trainer = spec.trainer_spec
        piece_types = spec.SentencePiece
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
            or any(
                p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for p in spec.pieces
            )
        ):
            raise ValueError(
                "the model must be plain unigram or BPE, with spaces before words"
            )

        def get_surface_bytes(piece: str, piece_type: int) -> bytes:
            if piece_type == piece_types.BYTE:
                return bytes.fromhex(piece[3:5])
            special_surfaces = {
                piece_types.CONTROL: "",
                piece_types.UNKNOWN: trainer.unk_surface,
            }
            return special_surfaces.get(piece_type, piece).encode()

        surfaces = [get_surface_bytes(p.piece, p.type) for p in spec.pieces]
        self._ids = {
            p.piece: i
            for i, p in enumerate(spec.pieces)
            if p.type == piece_types.NORMAL
        }
        self._bytes = {
            surfaces[i][0]: i
            for i, p in enumerate(spec.pieces)
            if p.type == piece_types.BYTE
        }
        self._surfaces = pa.array(surfaces)
        self._unknown = trainer.unk_id
        self._added = SPACE_MARK if spec.normalizer_spec.add_dummy_prefix else ""
        self._normalise = SentencePieceProcessor(model_proto=model_bytes).normalize

        scores = {piece: spec.pieces[i].score for piece, i in self._ids.items()}
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._viterbi = StreamingViterbi(
            scores, trainer.model_type == trainer.BPE, unknown_score
        )
        self._memo = WordEncodingCache(
            lambda segments: list(map(self._encode_one, segments))
        )
        self._characters = _code_points(
            "".join(piece for piece in scores if len(piece) == 1)
        )
        self._is_spanned = np.zeros(2**_PAIR_BITS, bool)
        pairs = "".join({a + b for piece in scores for a, b in pairwise(piece)})
        self._is_spanned[_pair_hashes(_code_points(pairs))[::2]] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._memo.encode(
            self._stretches(list(map(self._normalise, texts.to_pylist())))
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        surfaces = to_list_array(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0)),
            self._surfaces.take(ids),
        )
        texts = (
            raw.decode(errors="replace")
            for raw in pc.binary_join(surfaces, b"").to_pylist()
        )
        decoded = (
            text.removeprefix(self._added).replace(SPACE_MARK, " ") for text in texts
        )
        return pa.array(decoded, pa.string())

    def _stretches(self, texts: list[str]) -> TokenizedTexts:
        """Split normalised texts at boundaries no piece can span, including the unknown piece."""
        joined = "".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        code_points = _code_points(joined)
        utf8_bytes = np.frombuffer(f"{joined} ".encode(), np.uint8)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._is_spanned[_pair_hashes(code_points)]
        if not self._bytes:
            is_boundary[:-1] &= np.isin(code_points, self._characters)
        is_boundary[text_offsets] = True

        is_segment_start = utf8_bytes & 0xC0 != 0x80
        is_segment_start[is_segment_start] = is_boundary
        byte_offsets = np.flatnonzero(is_segment_start)
        buffers = pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)
        encoded = pa.LargeStringArray.from_buffers(
            len(byte_offsets) - 1, *buffers
        ).dictionary_encode()
        text_offsets = np.searchsorted(np.flatnonzero(is_boundary), text_offsets)
        return TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy(), text_offsets
        )

    def _encode_one(self, text: str) -> list[int]:
        ids = []
        for piece in self._viterbi.segment(text):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._bytes:
                ids.extend(self._bytes[byte] for byte in piece.encode())
            elif ids[-1:] != [self._unknown]:
                ids.append(self._unknown)
        return ids


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _pair_hashes(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * 0x9E3779B1 + code_points[1:] * 0x85EBCA6B) >> (
        32 - _PAIR_BITS
    )
