"""Compute every firing of a window: the on-time result, plus one revision per late reading.

Samples have two start windows here. From ``first_on_time`` onwards they count towards the on-time
result, and from ``first_settled`` onwards they precede the late readings now being added.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_div, nearest_rank
from fleetgauge.functions.windows import explode_windows
from fleetgauge.operators.chunks import (
    iter_group_chunks,
    repartition_and_sort,
    slice_batches,
)
from fleetgauge.operators.panes import DIGEST_COLUMNS, singleton_digest, gathered, merge
from fleetgauge.operators.scans import with_row_number
from fleetgauge.operators.skew import broadcast_if_small, group_limit, split_hot_keys
from fleetgauge.operators.sliding import block_length, block_index, explode_blocks
from fleetgauge.operators.sweep import Measure, Sweep
from fleetgauge.settings import JobSettings

_WINDOW_KEYS = ["device_id", "last_window"]
_BLOCK_KEYS = ["device_id", "_block"]
_ARRIVAL_ORDER = ["_time", "_number"]
_RESULT_COLUMNS = ["sample_count", "percentile95", "on_time_count"]
_RUNS_SCHEMA = (
    "device_id string, first_window bigint, last_window bigint, "
    "sample_count bigint, percentile95 double, on_time_count bigint"
)
_STEP_BITS = 31
_ROWS_PER_TURN = 2**15


def firings(
    panes: DataFrame,
    late_df: DataFrame,
    arrival_cols: tuple[str, str],
    settings: JobSettings,
) -> DataFrame:
    """Return the on-time result per device and ``window``, and the result after each late reading.

    ``panes`` holds digests, and ``late_df`` has one row per reading and window. Each result covers
    the readings received so far. ``revision`` numbers a window's results from 1, and ``is_late``
    marks those triggered by a late reading.
    """
    windows = settings.windows
    length = block_length(settings.windows)
    ranks = {"percentile95": nearest_rank(settings.fraction)}
    measure = Measure("sample_count", ranks, "first_on_time")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in _sweep_incrementally(batches, measure, length):
            yield from results.to_batches()

    def sweep(
        state_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        df = state_df.unionByName(updates_df, allowMissingColumns=True).select(
            updates_df.columns
        )
        # Digests have null arrival columns, so each sorts before the late readings of all its windows.
        return repartition_and_sort(
            df, keys, F.desc("last_window"), *_ARRIVAL_ORDER
        ).mapInArrow(process_partition, _RUNS_SCHEMA)

    late_df = late_df.withColumns(
        {"_block": block_index(F.col("window"), windows), **singleton_digest()}
    )
    late_df = late_df.selectExpr(
        *_BLOCK_KEYS,
        *DIGEST_COLUMNS,
        "window AS first_settled",
        "window + 1 AS first_on_time",
        "window AS last_window",
        f"unix_micros({arrival_cols[0]}) AS _time",
        f"{arrival_cols[1]} AS _number",
    )
    split = split_hot_keys(late_df, _BLOCK_KEYS)
    runs = sweep(explode_blocks(panes, windows), split.light, _BLOCK_KEYS)
    if split.hot is not None:
        step = floor_div(F.col("turn") - 1, group_limit(late_df.sparkSession)) + 1
        steps = with_row_number(split.hot, _WINDOW_KEYS, _ARRIVAL_ORDER, "turn")
        steps = steps.withColumn("_piece", step).drop("turn")
        prefix_df = _build_prefix_digests(steps, panes).withColumn(
            "first_settled", F.col("last_window")
        )
        prefix_df = prefix_df.withColumn(
            "_block", block_index(F.col("last_window"), windows)
        )
        revisions = sweep(prefix_df, steps, [*_WINDOW_KEYS, "_piece"])
        runs = runs.union(revisions.filter("sample_count > on_time_count"))
    return runs.select("device_id", explode_windows(), *_RESULT_COLUMNS).selectExpr(
        "device_id",
        "window",
        "int(sample_count - greatest(on_time_count, 1) + 1) AS revision",
        "sample_count",
        "percentile95",
        "sample_count > on_time_count AS is_late",
    )


def _sweep_incrementally(
    batches: Iterator[pa.RecordBatch], measure: Measure, length: int
) -> Iterator[pa.Table]:
    """Sweep late readings in chunks, emitting a group's on-time results with its last chunk."""
    state: list[pa.Table] = []
    for chunk, group_continues in iter_group_chunks(
        slice_batches(batches), _ROWS_PER_TURN
    ):
        chunk = pa.concat_tables(
            [*state, chunk], promote_options="default"
        ).combine_chunks()
        sweep = Sweep(chunk, "device_id", length)
        yield _compute_revisions(sweep, measure)
        if group_continues:
            state = _carry_over_state(chunk)
        else:
            state, on_time_runs = [], sweep.runs([measure])
            yield on_time_runs.append_column(
                "on_time_count", on_time_runs["sample_count"]
            )


def _carry_over_state(chunk: pa.Table) -> list[pa.Table]:
    """Return the state for later chunks. Late readings that have fired keep only their points."""
    is_on_time = pc.less_equal(chunk["first_on_time"], chunk["last_window"])
    in_pending_window = pc.less_equal(chunk["first_settled"], chunk["last_window"][-1])
    chunk = chunk.filter(pc.or_(is_on_time, in_pending_window))
    fired = chunk.filter(chunk["_number"].is_valid()).drop_columns(_ARRIVAL_ORDER)
    points = [pa.table(gathered(batch)) for batch in fired.to_batches()]
    return [chunk.filter(chunk["_number"].is_null()), *points]


def _compute_revisions(sweep: Sweep, measure: Measure) -> pa.Table:
    """Compute one revision per late reading, adding a sweep position for each after its window."""
    samples, stop = sweep.samples, sweep.stop
    late_indices = np.flatnonzero(samples["_number"].is_valid())
    time_us, seq = (samples[name].drop_null().to_numpy() for name in _ARRIVAL_ORDER)
    late_indices = late_indices[np.lexsort((seq, time_us, stop[late_indices]))]
    revised_positions = stop[late_indices] - 1

    def to_expanded_axis(positions: np.ndarray) -> np.ndarray:
        return positions + np.searchsorted(revised_positions, positions)

    start = to_expanded_axis(sweep.start("first_settled"))
    start[late_indices] = revised_positions + np.arange(1, len(late_indices) + 1)
    return pa.table(
        sweep.windows(revised_positions, revised_positions)
        | sweep.probe(measure, start, to_expanded_axis(stop), start[late_indices])
        | sweep.probe(
            Measure("on_time_count"),
            sweep.start("first_on_time"),
            stop,
            revised_positions,
        )
    )


def _build_prefix_digests(steps: DataFrame, panes: DataFrame) -> DataFrame:
    """Build digests of all data preceding each step (``_piece``) in a burst of late readings.

    Step 0 is the window's initial state. Steps are grouped into pairs of dyadic intervals of size
    1, 2, 4 and so on. A step's prefix consists of the left interval of every pair whose right
    interval contains the step.
    """
    devices = broadcast_if_small(steps.select("device_id").distinct())
    initial_df = (
        panes.join(devices, "device_id", "left_semi")
        .filter("first_settled <= last_window")
        .select("*", explode_windows("first_settled"))
        .selectExpr(
            "device_id",
            "window AS last_window",
            "if(first_on_time <= window, window, window + 1) AS first_on_time",
            "0L AS _piece",
            *DIGEST_COLUMNS,
        )
    )
    digests = initial_df.union(steps.select(initial_df.columns))
    digests = merge(digests, [*_WINDOW_KEYS, "first_on_time", "_piece"])
    join_keys = [*_WINDOW_KEYS, "level", "pair"]

    def explode_levels(df: DataFrame, side: int) -> DataFrame:
        return (
            df.withColumn("level", F.explode(F.lit(list(range(_STEP_BITS)))))
            .filter(F.getbit("_piece", "level") == side)
            .withColumn("pair", F.expr("shiftright(_piece, level + 1)"))
        )

    right_df = explode_levels(steps.select(*_WINDOW_KEYS, "_piece").distinct(), 1)
    left_df = explode_levels(digests, 0).join(right_df, join_keys, "left_semi")
    return merge(left_df, [*join_keys, "first_on_time"]).join(right_df, join_keys)
