"""The event clock: for each event, the maximum event time among all earlier arrivals.

The clock determines which windows an event is on time for, revises or misses. Spark's watermark
advances only between micro-batches, so its results depend on batch boundaries, and it drops late
rows instead of exposing them. This clock advances per event and has neither limitation.

``arrival_cols`` names the two columns that order the events: a timestamp and a unique number.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import clamp, floor_div
from fleetgauge.functions.windows import first_ending_after
from fleetgauge.operators.scans import max_before, with_running_aggregates
from fleetgauge.operators.skew import broadcast_if_small, collect_if_small, group_limit
from fleetgauge.operators.sliding import as_samples
from fleetgauge.settings import JobSettings, Windows

# An average arrival-time bucket (``_stretch``) is this many times smaller than a hot group.
# The bucket count is capped because a single task scans one row per bucket.
_STRETCHES_PER_GROUP, _MAX_STRETCHES = 4, 2**24
_MAX_STEPS_PER_BUCKET = 256
_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ClockedEvents:
    """Events with their ``clock_ms``, and the clock value after the last event."""

    events: DataFrame
    final_ms: int


def with_exact_clock(events: DataFrame, arrival_cols: tuple[str, str]) -> DataFrame:
    """Add ``clock_ms`` at millisecond precision (null for the first event). Shuffles events once.

    Computes a running maximum within equal-width buckets of arrival time, then combines it with the
    maximum event time of all earlier buckets. Only buckets that contain a burst are split further.
    """
    time_us = F.unix_micros(arrival_cols[0])
    count, span_us = events.agg(F.count("*"), F.max(time_us) - F.min(time_us)).first()
    min_buckets = _STRETCHES_PER_GROUP * count // group_limit(events.sparkSession)
    target_buckets = max(math.isqrt(count), min_buckets)
    width_us = (span_us or 0) // min(target_buckets + 1, _MAX_STRETCHES) + 1
    events = events.withColumn("_stretch", floor_div(time_us, width_us))

    preceding = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    prefix_max_df = events.groupBy("_stretch").agg(
        F.max(F.max("event_ms")).over(preceding).alias("_inherited_ms")
    )
    return (
        with_running_aggregates(
            events,
            ["_stretch"],
            arrival_cols,
            {"clock_ms": max_before(F.col("event_ms"))},
        )
        .join(broadcast_if_small(prefix_max_df), "_stretch")
        .withColumn("clock_ms", F.greatest("clock_ms", "_inherited_ms"))
        .drop("_stretch", "_inherited_ms")
    )


def compute_event_clock(
    events: DataFrame, arrival_cols: tuple[str, str], tick_ms: int, start_ms: int = 0
) -> ClockedEvents:
    """Add ``clock_ms``, rounded down to the tick, without shuffling the events.

    Only the first event in a tick can advance the clock to it, so one row per tick describes the
    full timeline. The row count grows with the time span, not with traffic. Falls back to the exact
    clock if there are still too many rows to broadcast, or if they all arrived in one burst.
    """
    time_col, seq_col = arrival_cols
    tick = (floor_div(F.col("event_ms"), tick_ms) * tick_ms).alias("clock_ms")
    # A struct makes each task sort by tick, which is cheaper here than using a wide decimal.
    earliest = F.min(
        F.struct(
            F.unix_micros(time_col).alias("_time"), F.col(seq_col).alias("_number")
        )
    )
    candidates = events.where(F.col("event_ms") >= start_ms + tick_ms)
    first_arrivals = (
        candidates.groupBy(tick).agg(earliest.alias("at")).select("clock_ms", "at.*")
    )

    collected = collect_if_small(first_arrivals)
    timeline = (
        None if collected is None else _ClockTimeline(collected.to_pandas(), start_ms)
    )
    if timeline is not None and timeline.is_spread_out:
        return ClockedEvents(timeline.look_up(events, arrival_cols), timeline.final_ms)
    clock = F.greatest(floor_div(F.col("clock_ms"), tick_ms) * tick_ms, F.lit(start_ms))
    clocked_df = with_exact_clock(events, arrival_cols).withColumn("clock_ms", clock)
    return ClockedEvents(clocked_df, candidates.agg(F.max(tick)).first()[0])


def first_open_window(grace_ms: int | Column, windows: Windows) -> Column:
    """Return a sample's first window that the clock had not passed by ``grace_ms`` on arrival.

    ``last_window + 1`` means that the clock had passed all of its windows.
    """
    earliest = first_ending_after(F.col("clock_ms") - grace_ms, windows)
    return clamp(earliest, "first_window", F.col("last_window") + 1)


def classify_lateness(clocked_df: DataFrame, settings: JobSettings) -> DataFrame:
    """Convert clocked events to samples, splitting each window range in three by lateness.

    Windows before ``first_live`` had expired, those from there up to ``first_on_time`` are
    revised, and the rest were not yet due. ``too_late`` marks events with no live window.
    """
    windows = settings.windows
    lateness = settings.lateness
    return (
        as_samples(clocked_df, windows)
        .withColumns(
            {
                "first_live": first_open_window(lateness.expired_after_ms, windows),
                "first_on_time": first_open_window(lateness.due_after_ms, windows),
            }
        )
        .withColumn("too_late", F.col("first_live") > F.col("last_window"))
    )


def explode_revised_windows(classified_df: DataFrame) -> DataFrame:
    """Return one row per event and ``window`` that was due but still live when it arrived."""
    revised = F.sequence("first_live", F.col("first_on_time") - 1)
    return classified_df.where("first_live < first_on_time").withColumn(
        "window", F.explode(revised)
    )


class _ClockTimeline:
    """The clock as a step function. Each step covers ``(its arrival, the next step's arrival]``."""

    def __init__(self, first_arrivals: pd.DataFrame, start_ms: int) -> None:
        first_arrivals = first_arrivals.sort_values(["_time", "_number"])
        advances = first_arrivals[
            first_arrivals["clock_ms"] == first_arrivals["clock_ms"].cummax()
        ]
        times = advances["_time"].tolist() or [0]
        self._first_us = times[0]
        self._last_us = times[-1]
        self._width_us = (times[-1] - times[0]) // len(times) + 1
        steps_per_bucket = Counter(time // self._width_us for time in times)
        self.is_spread_out = max(steps_per_bucket.values()) <= _MAX_STEPS_PER_BUCKET

        initial_step = pd.DataFrame(
            {"clock_ms": [start_ms], "_time": -_INT64_MAX, "_number": 0}
        )
        steps = pd.concat([initial_step, advances], ignore_index=True)
        next_steps = steps[["_time", "_number"]].shift(-1, fill_value=_INT64_MAX)
        self._steps = steps.join(next_steps, rsuffix="_next")
        self.final_ms = int(steps["clock_ms"].max())

    def look_up(self, events: DataFrame, arrival_cols: tuple[str, str]) -> DataFrame:
        """Add ``clock_ms`` with a range join on arrival time, using as many buckets as steps."""
        steps_df = events.sparkSession.createDataFrame(
            pa.Table.from_pandas(self._steps)
        )
        buckets = F.sequence(self._bucket("_time"), self._bucket("_time_next"))
        time_us = F.unix_micros(arrival_cols[0])
        seq = F.col(arrival_cols[1])

        def is_after(suffix: str) -> Column:
            step_us = F.col(f"_time{suffix}")
            return (time_us > step_us) | (
                (time_us == step_us) & (seq > F.col(f"_number{suffix}"))
            )

        return events.join(
            F.broadcast(steps_df.withColumn("_bucket", F.explode(buckets))),
            (self._bucket(time_us) == F.col("_bucket"))
            & is_after("")
            & ~is_after("_next"),
        ).select(*events.columns, "clock_ms")

    def _bucket(self, time_us: Column | str) -> Column:
        clamped_us = clamp(time_us, F.lit(self._first_us), F.lit(self._last_us))
        return floor_div(clamped_us, self._width_us)
