"""Tests for sliding-window percentiles against a brute-force reference that sorts every window."""

from __future__ import annotations

import tracemalloc
from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge import JobSettings, Lateness, Windows
from fleetgauge.functions.numbers import nearest_rank
from fleetgauge.operators import panes
from fleetgauge.operators.chunks import map_chunks
from fleetgauge.operators.sliding import (
    as_samples,
    sliding_estimates,
    sliding_exact,
    sliding_value_ranks,
)
from fleetgauge.operators.sweep import Measure, Sweep
from fleetgauge.plans.percentiles.windowed import (
    QuantileReport,
    estimate_percentiles,
    compute_windowed_quantile,
)
from tests.support import at, create_df, percentile, collect_sorted_rows

EVENTS_SCHEMA = "device_id string, event_ms bigint, cpu_usage double"
OPERATORS = (sliding_estimates, sliding_exact)
FRACTIONS = {"lowest": 0, "median": 0.5, "p95": 0.95, "highest": 1}
MEASURE = Measure(
    "n", {name: nearest_rank(fraction) for name, fraction in FRACTIONS.items()}
)


def make_windows(size_ms, slide_ms):
    return Windows(timedelta(milliseconds=size_ms), timedelta(milliseconds=slide_ms))


def generate_events(count=300):
    rng = Random(2)
    return [
        (rng.choice("aaabc"), rng.randrange(-300, 900), float(rng.randrange(25)))
        for _ in range(count)
    ]


def group_values_by_window(events, size_ms, slide_ms):
    values_by_window = defaultdict(list)
    for device, event_ms, value in events:
        for window in range(
            (event_ms - size_ms) // slide_ms + 1, event_ms // slide_ms + 1
        ):
            values_by_window[device, window].append(value)
    return dict(sorted(values_by_window.items()))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"),
            st.integers(-2, 1),
            st.integers(-12, 12),
            st.integers(-12, 12),
            st.floats(allow_nan=False),
            st.integers(1, 5),
        ),
        min_size=1,
    )
)
def test_sweep_matches_brute_force(samples):
    columns = ("key", "_block", "first_window", "last_window", "value", "weight")
    runs = Sweep(pa.table(dict(zip(columns, zip(*samples)))), "key", 6).runs([MEASURE])
    values_by_window = defaultdict(list)
    for key, block, first, last, value, weight in samples:
        for window in range(max(first, 6 * block), min(last + 1, 6 * block + 6)):
            values_by_window[key, window] += [value] * weight
    assert sorted(
        (run["key"], window, run["n"], *[run[name] for name in FRACTIONS])
        for run in runs.to_pylist()
        for window in range(run["first_window"], run["last_window"] + 1)
    ) == sorted(
        (*key, len(values), *[percentile(values, q) for q in FRACTIONS.values()])
        for key, values in values_by_window.items()
    )


def test_sweep_does_not_copy_digest_key_per_point():
    key = "d" * 300
    values = [float(value) for value in range(2000)]
    digest = {"key": key, "_block": 0, "values": values, "weights": [3] * len(values)}
    chunk = pa.Table.from_pylist(
        [digest | {"first_window": w, "last_window": w} for w in range(6)]
    )
    baseline_bytes = pa.total_allocated_bytes()
    sweep = Sweep(chunk, "key", 6)
    assert pa.total_allocated_bytes() - baseline_bytes < chunk.nbytes
    assert [tuple(run.values()) for run in sweep.runs([MEASURE]).to_pylist()] == [
        (key, w, w, 6000, *[percentile(3 * values, q) for q in FRACTIONS.values()])
        for w in range(6)
    ]


def test_sweep_peak_memory_stays_close_to_block_size():
    values = np.random.default_rng(1).integers(0, 50_000, (300, 2000)).astype(float)
    rows = [
        {"key": "d", "_block": 0, "values": points, "weights": [2] * len(points)}
        | {"first_window": index % 6, "last_window": index % 6}
        for index, points in enumerate(values)
    ]
    chunk = pa.Table.from_pylist(rows)
    tracemalloc.start()
    try:
        runs = Sweep(chunk, "key", 6).runs([MEASURE])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * chunk.nbytes
    values_by_window = [2 * values[window::6].ravel().tolist() for window in range(6)]
    assert [tuple(run.values()) for run in runs.to_pylist()] == [
        (
            "d",
            w,
            w,
            200_000,
            *[percentile(values_by_window[w], q) for q in FRACTIONS.values()],
        )
        for w in range(6)
    ]


@pytest.mark.parametrize("operator", OPERATORS)
def test_results_are_independent_of_band_boundaries(
    spark, configure, monkeypatch, operator
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    monkeypatch.setattr("fleetgauge.operators.sweep._POINTS_PER_BAND", 3)
    events = generate_events()
    windows = make_windows(60, 10)
    samples = as_samples(create_df(spark, events, EVENTS_SCHEMA), windows)
    assert collect_sorted_rows(operator(samples, "device_id", windows, MEASURE)) == [
        (*key, len(values), *[percentile(values, q) for q in FRACTIONS.values()])
        for key, values in group_values_by_window(events, 60, 10).items()
    ]


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize("shape", [(60, 10), (50, 50), (70, 30)])
def test_sliding_tumbling_and_uneven_windows(spark, any_group_size, operator, shape):
    events = generate_events()
    windows = make_windows(*shape)
    samples = as_samples(create_df(spark, events, EVENTS_SCHEMA), windows)
    assert collect_sorted_rows(operator(samples, "device_id", windows, MEASURE)) == [
        (*key, len(values), *[percentile(values, q) for q in FRACTIONS.values()])
        for key, values in group_values_by_window(events, *shape).items()
    ]


def test_value_ranks_return_exclusive_and_inclusive_counts(spark, any_group_size):
    events = generate_events()
    windows = make_windows(60, 10)
    rng = Random(3)
    values_by_window = group_values_by_window(events, 60, 10)
    probes = [
        (*key, rng.randrange(-2, 54) / 2)
        for key in [*values_by_window, ("a", 999), ("unknown", 0)]
    ]
    result = sliding_value_ranks(
        as_samples(create_df(spark, events, EVENTS_SCHEMA), windows),
        create_df(spark, probes, "device_id string, window bigint, value double"),
        "device_id",
        windows,
    )
    assert collect_sorted_rows(result) == [
        (
            *key,
            len(values),
            sum(v < value for v in values),
            sum(v <= value for v in values),
        )
        for (key, values), (_, _, value) in zip(values_by_window.items(), probes)
    ]


def test_hot_key_rank_error_is_within_a_tenth_of_a_percent(spark, tmp_path):
    rng = np.random.default_rng(4)
    windows = make_windows(3000, 1000)
    event_ms = rng.integers(0, 6000, 100 * panes.CELLS)
    usage = rng.lognormal(event_ms / 2000)
    table = pa.table(
        {"device_id": ["hot"] * len(event_ms), "event_ms": event_ms, "cpu_usage": usage}
    )
    pq.write_table(table, tmp_path / "events.parquet")
    events = spark.read.parquet(str(tmp_path)).repartition(4)

    digests = panes.digest(
        as_samples(events, windows), ["device_id", "last_window"]
    ).collect()
    assert [len(row["values"]) <= panes.CELLS + 2 for row in digests] == [True] * 6
    result = estimate_percentiles(events, [0.5, 0.95, 0.999], windows).orderBy(
        "window_end"
    )
    for window, row in zip(range(-2, 6), result.collect(), strict=True):
        values = usage[(event_ms >= 1000 * window) & (event_ms < 1000 * window + 3000)]
        assert row.sample_count == len(values)
        percentile_ranks = [
            np.mean(values <= row[name]) for name in ("p50", "p95", "p99_9")
        ]
        assert percentile_ranks == pytest.approx([0.5, 0.95, 0.999], abs=0.001)


def test_hot_pane_digest_preserves_both_tails(spark):
    usage = [0.0] + [10.0] * 199_989 + [100.0] * 10
    events = create_df(
        spark, [("hot", 1, value) for value in usage], EVENTS_SCHEMA
    ).repartition(4)
    result = estimate_percentiles(events, [0, 0.5, 0.99999, 1], make_windows(10, 10))
    assert [row[3:] for row in collect_sorted_rows(result)] == [
        (len(usage), 0.0, 10.0, 100.0, 100.0)
    ]


def test_early_digest_flush_loses_no_samples(spark, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(panes, "_BUFFERED_POINTS", 20)
    windows = make_windows(60, 10)
    samples = as_samples(create_df(spark, generate_events(), EVENTS_SCHEMA), windows)
    estimated, exact = (f(samples, "device_id", windows, MEASURE) for f in OPERATORS)
    assert collect_sorted_rows(estimated) == collect_sorted_rows(exact)


def test_repeated_buffer_flushes_yield_one_digest_per_pane(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(panes, "_BUFFERED_POINTS", 20)
    samples = spark.range(0, 1200, 1, 4).selectExpr(
        "id % 30 AS pane", "double(id) AS value"
    )
    assert collect_sorted_rows(panes.digest(samples, ["pane"])) == [
        (pane, list(range(pane, 1200, 30)), [1] * 40) for pane in range(30)
    ]


def test_incremental_merge_memory_is_bounded_by_buffer_size():
    keys = ["device", "first_window", "last_window"]
    batch_size = 10_000
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()

    def make_digest_batch(index):
        device = np.arange(batch_size)
        window = np.full(batch_size, index)
        batch = pa.record_batch(
            [device, window, window, 1.0 * device + index], [*keys, "value"]
        )
        return panes._as_digests(batch.take(device))

    def generate_batches():
        for index in range(50):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield make_digest_batch(index)

    buffer_bytes = make_digest_batch(0).nbytes / batch_size * panes._BUFFERED_POINTS
    total_weights = np.zeros((batch_size, 50), np.int64)
    tracemalloc.start()
    try:
        for digests in panes._merge_incrementally(generate_batches(), keys, len):
            _, values, weights = panes.as_points(digests)
            device, window = (
                digests["device"].to_numpy(),
                digests["last_window"].to_numpy(),
            )
            assert np.array_equal(values, device + window)
            total_weights[device, window] += weights
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (total_weights == 1).all()
    assert max(allocated_bytes) < buffer_bytes
    assert peak_bytes < 2 * buffer_bytes


def test_chunk_size_stays_bounded_as_digest_count_grows(spark):
    def compute_chunk_stats(chunk):
        groups = chunk.group_by("key").aggregate([([], "count_all")])
        num_points = len(chunk["values"].combine_chunks().flatten())
        return groups.append_column("points", pa.repeat(num_points, len(groups)))

    def get_max_chunk_size(num_keys):
        df = spark.range(4 * num_keys).selectExpr(
            "id div 4 key", "array_repeat(0D, 2000) `values`"
        )
        result = map_chunks(
            df,
            ["key"],
            compute_chunk_stats,
            "key bigint, count_all bigint, points bigint",
        )
        result = collect_sorted_rows(result)
        assert [row[:2] for row in result] == [(key, 4) for key in range(num_keys)]
        return max(row[2] for row in result)

    assert get_max_chunk_size(600) < 1.5 * get_max_chunk_size(60)


def test_quantile_report_supports_custom_columns(spark):
    rows = [
        (7, at(0), 1),
        (7, at(59), 3),
        (7, at(60), 9),
        (None, at(0), 5),
        (7, None, 5),
    ]
    hourly = Windows(timedelta(hours=1), timedelta(hours=1))
    report = QuantileReport(
        key="rack", time="seen", measure="watts", windows=hourly, fraction=0.5
    )
    result = compute_windowed_quantile(
        create_df(spark, rows, "rack int, seen timestamp, watts int"), report
    )
    assert collect_sorted_rows(result) == [
        (7, at(0), at(60), 2, 1.0),
        (7, at(60), at(120), 1, 9.0),
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: make_windows(10, 0),
        lambda: make_windows(10, 20),
        lambda: Lateness(allowed=timedelta(seconds=-1)),
        lambda: JobSettings(fraction=95),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
