"""Compute sliding percentiles for one chunk of samples within a task.

Sorting every window would process each sample thirty times. Instead, each sample is one interval
on a window axis, values are replaced by ordinal *codes* (0 for the smallest, 1 for the next), and
all windows are searched together, one bit at a time. This is a wavelet matrix with signed weights.
Each search covers one *band* of adjacent values, so its size does not grow with the chunk size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from fleetgauge.functions.numbers import Rank
from fleetgauge.operators.panes import as_points

_POINTS_PER_BAND = 2**15


@dataclass(frozen=True)
class Measure:
    """A count and a set of order statistics, identified by their output column names.

    ``since`` names the column holding the first window in which a sample is counted. This excludes
    a late reading from its older windows; a value of ``last_window + 1`` excludes it from all.
    """

    count: str
    ranks: Mapping[str, Rank] = field(default_factory=dict)
    since: str = "first_window"


class Sweep:
    """A sweep over a chunk of samples, with the windows of all keys mapped onto one integer axis.

    A sample counts only in the ``block_length`` windows of its assigned ``_block``. It may have a
    ``weight``, and a ``_piece`` salt that separates it from the block's other salt buckets. A
    digest is a sample with multiple values that share one copy of its key and window range.
    """

    def __init__(self, samples: pa.Table, key: str, block_length: int) -> None:
        def get_column_or_default(name: str, default: int) -> np.ndarray:
            has_column = name in samples.column_names
            return (
                samples[name].to_numpy()
                if has_column
                else np.full(len(samples), default)
            )

        if "values" in samples.column_names:
            self._owners, values, self._weights = as_points(samples)
        else:
            self._owners = np.arange(len(samples))
            values = samples["value"].to_numpy()
            self._weights = get_column_or_default("weight", 1)
        self.samples, self._key = samples, key
        keys = samples[key].combine_chunks().dictionary_encode()
        group_ids = (
            get_column_or_default("_piece", 0) * len(keys.dictionary)
            + keys.indices.to_numpy()
        )
        block_start = samples["_block"].to_numpy() * block_length
        stop_window = np.clip(
            samples["last_window"].to_numpy() + 1,
            block_start,
            block_start + block_length,
        )
        self._keys = keys.dictionary
        self._origin = block_start.min()
        self._span = stop_window.max() + 1 - self._origin
        self._shift = group_ids * self._span - self._origin
        self._floor, self.stop = block_start + self._shift, stop_window + self._shift

        band_offsets = range(_POINTS_PER_BAND, len(values), _POINTS_PER_BAND)
        self._values = values
        self._bands = np.split(np.argsort(values), band_offsets)

    def start(self, column: str) -> np.ndarray:
        """Return each sample's start position on the axis, given its first window in ``column``."""
        return np.clip(
            self.samples[column].to_numpy() + self._shift, self._floor, self.stop
        )

    def windows(self, first: np.ndarray, last: np.ndarray) -> dict[str, pa.Array]:
        """Map axis intervals back to their keys and window ranges."""
        return {
            self._key: self._keys.take(first // self._span % len(self._keys)),
            "first_window": pa.array(first % self._span + self._origin),
            "last_window": pa.array(last % self._span + self._origin),
        }

    def runs(self, measures: Sequence[Measure]) -> pa.Table:
        """Compute the measures for each run of consecutive windows with the same samples."""
        starts = [self.start(measure.since) for measure in measures]
        boundaries = np.unique_counts(np.concatenate([*starts, self.stop])).values
        columns = self.windows(boundaries[:-1], boundaries[1:] - 1)
        for measure, start in zip(measures, starts):
            columns |= self.probe(measure, start, self.stop, boundaries[:-1])
        return pa.table(columns).filter(
            sum(columns[m.count].to_numpy() for m in measures) > 0
        )

    def probe(
        self,
        measure: Measure,
        start: np.ndarray,
        stop: np.ndarray,
        positions: np.ndarray,
    ) -> dict[str, pa.Array]:
        """Evaluate a measure at ascending ``positions``, counting samples in ``[start, stop)``."""
        start, stop = np.searchsorted(positions, start), np.searchsorted(
            positions, stop
        )

        def get_weighted_intervals(
            band: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            sample_indices = self._owners[band]
            return self._weights[band], start[sample_indices], stop[sample_indices]

        counts = sum(
            _compute_active_weights(len(positions), *get_weighted_intervals(band))
            for band in self._bands
        )
        columns = {measure.count: pa.array(counts)}
        if measure.ranks:
            ranks = np.array([rank.of_array(counts) for rank in measure.ranks.values()])
            rank_values = np.zeros(ranks.shape, self._values.dtype)
            for band in self._bands:
                band_weight = _compute_active_weights(
                    len(positions), *get_weighted_intervals(band)
                )
                in_band = (ranks > 0) & (ranks <= band_weight)
                if in_band.any():
                    codes = np.arange(len(band), dtype=np.int32)
                    search = _VectorizedRankSearch(
                        codes, *get_weighted_intervals(band), np.nonzero(in_band)[1]
                    )
                    rank_values[in_band] = self._values[
                        band[search.codes_at(ranks[in_band])]
                    ]
                ranks -= band_weight
            for name, values in zip(measure.ranks, rank_values):
                columns[name] = pa.array(values, mask=counts == 0)
        return columns

    def standings(self) -> pa.Table:
        """For each query (a sample of weight 0), count its window's values ``<`` and ``<=`` it."""
        start = self.start("first_window")
        is_query = self._weights == 0
        all_codes = np.unique(self._values, return_inverse=True)[1].astype(np.int32)
        positions = start[is_query]
        query_codes = all_codes[is_query]
        search = _VectorizedRankSearch(
            all_codes, self._weights, start, self.stop, positions
        )
        counts = search.weight()
        below = np.zeros_like(positions)
        for bit in search.bits:
            in_upper_half = query_codes & bit > 0
            below += search.weight_of_lower_half(bit) * in_upper_half
            search.follow(bit, in_upper_half)
        rank_counts = {
            "sample_count": counts,
            "below": below,
            "up_to": below + search.weight(),
        }
        return pa.table(self.windows(positions, positions) | rank_counts)


class _VectorizedRankSearch:
    """A binary search over value codes, vectorized across axis positions.

    Each sample contributes two weight deltas, and each position sums the deltas up to it. Every
    step moves the deltas whose code has a 0 in the next bit to the front, and each position
    descends into its selected half. The start and stop deltas of all other codes cancel out.
    """

    def __init__(
        self,
        codes: np.ndarray,
        weights: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        boundaries = np.concatenate([start, stop])
        order = np.argsort(boundaries)
        self._codes = np.tile(codes, 2)[order]
        self._changes = np.concatenate([weights, -weights])[order]
        self._seen = np.searchsorted(boundaries[order], positions, side="right")
        self.bits = [
            1 << bit_index
            for bit_index in reversed(range(int(codes.max()).bit_length()))
        ]

    def weight(self) -> np.ndarray:
        """Return the total weight of the remaining candidate codes at each position."""
        return _prefix_sums(self._changes)[self._seen]

    def codes_at(self, ranks: np.ndarray) -> np.ndarray:
        """Run the search to completion and return the code at each position's 1-based rank."""
        codes = np.zeros_like(ranks)
        for bit in self.bits:
            lower_weight = self.weight_of_lower_half(bit)
            in_upper_half = ranks > lower_weight
            codes = 2 * codes + in_upper_half
            ranks = ranks - lower_weight * in_upper_half
            self.follow(bit, in_upper_half)
        return codes

    def weight_of_lower_half(self, bit: int) -> np.ndarray:
        return _prefix_sums(self._changes * (self._codes & bit == 0))[self._seen]

    def follow(self, bit: int, in_upper_half: np.ndarray) -> None:
        is_low = self._codes & bit == 0
        low_indices = np.flatnonzero(is_low)
        high_indices = np.flatnonzero(~is_low)
        low_counts = _prefix_sums(is_low)[self._seen]
        self._seen = np.where(
            in_upper_half, len(low_indices) + self._seen - low_counts, low_counts
        )
        order = np.concatenate([low_indices, high_indices])
        self._codes, self._changes = self._codes[order], self._changes[order]


def _compute_active_weights(
    count: int, weights: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Sum the weights of the ``[start, stop)`` intervals covering each position below ``count``."""
    deltas = np.zeros(count + 1, np.int64)
    np.add.at(deltas, start, weights)
    np.subtract.at(deltas, stop, weights)
    return np.cumsum(deltas[:-1])


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.int64)
    sums[1:] = values
    return np.cumsum(sums, out=sums)
