"""Streaming Viterbi segmentation over the lattice of a SentencePiece vocabulary.

Each character boundary stores the best path ending there. No piece is longer than ``window``, so at
most that many paths can still be extended. Once all active paths share a common ancestor, the
pieces before it are final and are emitted.

In a unigram model, the best path has the highest total score. BPE scores are merge priorities, so
their sum is meaningless. However, BPE produces the only segmentation in which every adjacent pair
of pieces, re-encoded in isolation, yields the same two pieces. Allowing only those transitions
leaves exactly the BPE path.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

_STEP_CACHE_SIZE = 2**18


class _Path:
    """Best path to a boundary, stored as its score, last piece and a backpointer (``before``)."""

    __slots__ = ("before", "end", "piece", "score")

    def __init__(
        self, end: int, score: float, piece: str, before: _Path | None
    ) -> None:
        self.end = end
        self.score = score
        self.piece = piece
        self.before = before


class StreamingViterbi:
    """Segments text into the pieces in ``scores``. Each unknown character becomes its own piece."""

    def __init__(
        self, scores: Mapping[str, float], by_merges: bool, unknown_score: float
    ) -> None:
        self._scores = scores
        self._unknown_score = unknown_score
        self._extend = self._merged_path if by_merges else self._likeliest_path
        self._beginnings = {
            piece[:n] for piece in scores for n in range(1, len(piece) + 1)
        }
        self.window = max(map(len, scores), default=1)
        self._read = lru_cache(_STEP_CACHE_SIZE)(self._pieces_ending)
        self._can_follow = lru_cache(_STEP_CACHE_SIZE)(self._stay_apart)

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of a normalised text as soon as it is final."""
        committed = _Path(0, 0.0, "", None)
        active_paths = deque([committed], self.window)
        suffix = ""
        for end, character in enumerate(characters, 1):
            suffix, pieces = self._read(suffix + character)
            active_paths.append(self._extend(end, pieces, active_paths))
            if end % self.window == 0:
                # Only paths ending within the matched piece prefix can still be extended.
                ancestor = _find_common_ancestor(
                    list(active_paths)[-len(suffix) - 1 :], committed
                )
                yield from _backtrack_pieces(committed, ancestor)
                committed, ancestor.before = ancestor, None
        yield from _backtrack_pieces(committed, active_paths[-1])

    def _pieces_ending(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix that is a piece prefix, and all suffixes that are pieces."""
        suffixes = [
            text[i:] for i in range(len(text) - 1) if text[i:] in self._beginnings
        ]
        pieces = [suffix for suffix in suffixes if suffix in self._scores]
        return suffixes[0] if suffixes else text[-1], [*pieces, text[-1]]

    def _likeliest_path(
        self, end: int, pieces: list[str], active_paths: deque[_Path]
    ) -> _Path:
        def score_path(piece: str) -> float:
            return active_paths[-len(piece)].score + self._scores.get(
                piece, self._unknown_score
            )

        best_piece = max(pieces, key=score_path)
        return _Path(
            end, score_path(best_piece), best_piece, active_paths[-len(best_piece)]
        )

    def _merged_path(
        self, end: int, pieces: list[str], active_paths: deque[_Path]
    ) -> _Path:
        for piece in pieces:
            prev_path = active_paths[-len(piece)]
            if len(piece) == 1 or self._can_follow(prev_path.piece, piece):
                break
        return _Path(end, 0.0, piece, prev_path)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE re-encodes ``left + right`` as the same two pieces.

        Merges are applied by descending score, leftmost first on ties.
        """
        symbols = list(left + right)
        while merges := [
            (-self._scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in self._scores
        ]:
            i = min(merges)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])


def _find_common_ancestor(paths: list[_Path], committed: _Path) -> _Path:
    """Return the paths' latest common ancestor, or ``committed`` if the lookback limit is reached.

    Paths may never converge within a long run of one character. To keep deep searches rare, the
    lookback is limited to a constant times the largest power of two that divides the position.
    """
    frontier = {path.end: path for path in paths}
    position = paths[-1].end
    min_position = position - 64 * (position & -position)
    while len(frontier) > 1:
        prev_path = frontier.pop(max(frontier)).before
        if prev_path.end < min_position:
            return committed
        frontier[prev_path.end] = prev_path
    return frontier.popitem()[1]


def _backtrack_pieces(start: _Path, path: _Path) -> list[str]:
    pieces = []
    while path is not start:
        pieces.append(path.piece)
        path = path.before
    return pieces[::-1]
