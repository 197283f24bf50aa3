"""State management shared by all sliding-window jobs: pane digests for unexpired windows.

State is stored per pane, not per window, so an event is stored once instead of thirty times. Each
batch writes digests for its own events and leaves earlier digests unchanged until they expire.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import nearest_rank
from fleetgauge.functions.windows import window_bounds
from fleetgauge.operators.event_clock import (
    classify_lateness,
    explode_revised_windows,
    compute_event_clock,
)
from fleetgauge.operators.firings import firings
from fleetgauge.operators.panes import digest, merge
from fleetgauge.operators.sliding import sliding_digests
from fleetgauge.operators.sweep import Measure
from fleetgauge.settings import JobSettings
from fleetgauge.streaming.consumer import MicroBatch

# Compact state beyond this many batches, so they don't accumulate when the event clock stalls.
MAX_BATCHES_KEPT = 64

_PANE_KEY = ("device_id", "first_live", "first_on_time", "last_window")
_PANES_SCHEMA = (
    "device_id string, first_live bigint, first_on_time bigint, last_window bigint, "
    "values array<double>, weights array<bigint>"
)

_log = logging.getLogger(__name__)


class LiveWindows:
    """A micro-batch of valid events, classified by lateness and combined with prior pane state.

    Use as a context manager to cache the batch's digests and avoid recomputing them.
    """

    def __init__(
        self,
        events: DataFrame,
        arrival_cols: tuple[str, str],
        batch: MicroBatch,
        settings: JobSettings,
    ) -> None:
        self._arrival = arrival_cols
        self._batch = batch
        self._settings = settings
        self._shape = {
            "size_ms": settings.windows.size_ms,
            "slide_ms": settings.windows.slide_ms,
        }
        progress = batch.value("progress", {"clocks_ms": [], "windows": self._shape})
        if progress["windows"] != self._shape:
            raise ValueError(f"this checkpoint holds windows of {progress['windows']}")

        # Event clock at the end of each batch whose panes are retained in state.
        self._earlier_ms = progress["clocks_ms"]
        self._start_ms = max(self._earlier_ms, default=0)
        clock_result = compute_event_clock(
            events, arrival_cols, settings.tick_ms, self._start_ms
        )
        self.clock_ms = clock_result.final_ms
        self.arrivals = classify_lateness(clock_result.events, settings)
        self._fresh = digest(self.arrivals.filter("NOT too_late"), _PANE_KEY)
        self._inherited = batch.rows("panes", _PANES_SCHEMA, len(self._earlier_ms))

    def __enter__(self) -> LiveWindows:
        self._fresh.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._fresh.unpersist()

    def fired_or_revised(self) -> DataFrame:
        """Return the current result for each window that became due or accepted a late event."""
        settled = Measure("settled_count", since="first_settled")
        results_df = self._results(self._due_panes(), settled)
        return results_df.filter(
            self._is_newly_due() | (F.col("sample_count") > F.col(settled.count))
        )

    def firings(self) -> DataFrame:
        """Return results like :meth:`fired_or_revised`, but with a numbered row per late event."""
        late_events_df = explode_revised_windows(self.arrivals)
        return (
            firings(self._due_panes(), late_events_df, self._arrival, self._settings)
            .filter(self._is_newly_due() | F.col("is_late"))
            .select("*", *window_bounds(self._settings.windows))
        )

    def still_open(self) -> DataFrame:
        """Return the provisional result for each window that is not yet due."""
        first_pending = self._settings.first_pending(self.clock_ms)
        return self._results(self._panes_from(first_pending)).filter(
            F.col("window") >= first_pending
        )

    def hand_on(self) -> None:
        """Checkpoint the event clock and this batch's panes that belong to an unexpired window."""
        first_live = self._settings.first_live(self.clock_ms)
        # A batch's panes are never ahead of its final event clock, so expire batches by that clock.
        retained_clocks_ms = [
            ms
            for ms in self._earlier_ms
            if ms // self._settings.windows.slide_ms >= first_live
        ]
        panes_df = self._fresh.filter(F.col("last_window") >= first_live)
        if len(retained_clocks_ms) >= MAX_BATCHES_KEPT:
            retained_clocks_ms = []
            panes_df = merge(self._panes_from(first_live), _PANE_KEY)
        self._batch.keep_rows("panes", _PANES_SCHEMA, panes_df)
        self._batch.keep_earlier(len(retained_clocks_ms))
        progress = {
            "clocks_ms": [*retained_clocks_ms, self.clock_ms],
            "windows": self._shape,
        }
        self._batch.keep_value("progress", progress)
        _log.info(
            "the event clock is at %s",
            datetime.fromtimestamp(self.clock_ms / 1000, UTC),
        )

    def _is_newly_due(self) -> Column:
        first_pending_before, first_pending_after = map(
            self._settings.first_pending, (self._start_ms, self.clock_ms)
        )
        return F.col("window").between(first_pending_before, first_pending_after - 1)

    def _panes_from(self, window: int) -> DataFrame:
        """Return the new and stored panes that contribute to ``window`` or a later window.

        ``first_settled`` excludes the windows that a pane revises in the current batch.
        """
        new_panes_df = self._fresh.withColumn("first_settled", F.col("first_on_time"))
        stored_panes_df = self._inherited.withColumn(
            "first_settled", F.col("first_live")
        )
        return new_panes_df.unionByName(stored_panes_df).filter(
            F.col("last_window") >= window
        )

    def _due_panes(self) -> DataFrame:
        """Return all panes of windows that were due and unexpired at some point in this batch."""
        last_due = self._settings.first_pending(self.clock_ms) - 1
        return (
            self._panes_from(self._settings.first_live(self._start_ms))
            .filter(F.col("last_window") < last_due + self._settings.windows.overlap)
            .withColumn("last_window", F.least("last_window", F.lit(last_due)))
        )

    def _results(self, panes_df: DataFrame, *extra_measures: Measure) -> DataFrame:
        windows = self._settings.windows
        rank = nearest_rank(self._settings.fraction)
        measure = Measure("sample_count", {"percentile95": rank}, "first_live")
        results_df = sliding_digests(
            panes_df, "device_id", windows, measure, *extra_measures
        )
        return results_df.select("*", *window_bounds(windows))
