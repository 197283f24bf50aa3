"""Test that operators return the same results whether a group runs in one task or across several."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import nearest_rank
from fleetgauge.operators.chunks import map_chunks
from fleetgauge.operators.event_clock import compute_event_clock, with_exact_clock
from fleetgauge.operators.scans import (
    last_before,
    max_before,
    with_row_number,
    with_running_aggregates,
    sum_before,
)
from fleetgauge.operators.selection import order_statistics
from fleetgauge.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    GROUP_LIMIT_SETTING,
    range_partition,
    split_hot_keys,
)
from tests.support import at, create_df, percentile, collect_sorted_rows

SERIES_SCHEMA = "key string, step int, value bigint"
ARRIVAL_ORDER = ("received_at", "number")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 60,000 rows, a third of which have key 0."""
    return spark.range(60_000).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, 1 + id % 1000)")
    )


@pytest.fixture
def series():
    rng = Random(5)
    rows = [("a", step, rng.choice([None, *range(9)])) for step in range(120)]
    return [
        *rows,
        ("b", 0, 4),
        ("b", 1, None),
        *[("nulls", step, None) for step in range(9)],
    ]


def get_values_for_key(series, key, limit=None):
    return [value for k, _, value in series if k == key][:limit]


def test_split_isolates_hot_key_and_preserves_all_rows(lopsided):
    split = split_hot_keys(lopsided, ["key"], limit=1000)
    assert collect_sorted_rows(split.hot.groupBy("key").count()) == [(0, 20_000)]
    assert split.light.count() == 40_000
    bucket_sizes_df = split.dealt_out(split.hot, ["id"]).groupBy("_piece").count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 1500


def test_hot_groups_fall_back_to_first_key_above_broadcast_limit(lopsided, configure):
    configure(BROADCAST_LIMIT_SETTING, 3)
    split = split_hot_keys(
        lopsided.withColumn("minute", F.col("id") % 10), ["key", "minute"], 500
    )
    assert collect_sorted_rows(split.hot_groups, "key") == [(0,)]
    assert (split.hot.count(), split.light.count()) == (20_000, 40_000)


def test_range_partitions_are_bounded_and_ordered(lopsided, configure):
    configure(GROUP_LIMIT_SETTING, 64_000)
    ranges = range_partition(lopsided, ["id"], 60_000).groupBy("_range")
    range_stats = collect_sorted_rows(
        ranges.agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert all(
        max_id - min_id + 1 == size <= 1000 for _, min_id, max_id, size in range_stats
    )
    assert [row[1] for row in range_stats[1:]] == [
        row[2] + 1 for row in range_stats[:-1]
    ]


def test_chunks_keep_groups_intact_across_arrow_batches(lopsided, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 80)

    def count_by_key(chunk):
        key_counts = chunk["key"].value_counts()
        return pa.table(
            {"key": key_counts.field("values"), "count": key_counts.field("counts")}
        )

    result_df = map_chunks(lopsided, ["key"], count_by_key, "key bigint, count bigint")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        lopsided.groupBy("key").count()
    )


def test_running_aggregates(spark, series, any_group_size):
    value_col = F.col("value")
    aggregates = {
        "sum": sum_before(value_col),
        "max": max_before(value_col),
        "last": last_before(value_col),
    }
    result_df = with_running_aggregates(
        create_df(spark, series, SERIES_SCHEMA), ["key"], ["step"], aggregates
    )
    expected = []
    for key, step, _ in series:
        preceding = [v for v in get_values_for_key(series, key, step) if v is not None]
        expected.append(
            (
                key,
                step,
                sum(preceding),
                max(preceding, default=None),
                [None, *preceding][-1],
            )
        )
    assert collect_sorted_rows(result_df, "key", "step", *aggregates) == expected


def test_row_number_in_descending_order(spark, series, any_group_size):
    result_df = with_row_number(
        create_df(spark, series, SERIES_SCHEMA), ["key"], [F.desc("step")], "place"
    )
    assert collect_sorted_rows(result_df, "key", "step", "place") == [
        (key, step, len(get_values_for_key(series, key)) - step)
        for key, step, _ in series
    ]


def test_order_statistics_skip_nulls(spark, series, any_group_size):
    ranks = {"p07": nearest_rank(0.07), "p95": nearest_rank(0.95)}
    df = create_df(spark, series, SERIES_SCHEMA)
    result_df = order_statistics(
        df, ["key"], "value", ranks, F.count("*").alias("rows")
    )
    expected = []
    for key in ("a", "b", "nulls"):
        values = get_values_for_key(series, key)
        non_null = [value for value in values if value is not None]
        expected.append(
            (key, len(values), percentile(non_null, 0.07), percentile(non_null, 0.95))
        )
    assert collect_sorted_rows(result_df, "key", "rows", *ranks) == expected


@pytest.mark.parametrize(
    "arrivals", ["steady", "one_burst", "with_outlier", "too_many_to_ship"]
)
def test_event_clock_is_max_preceding_event_time(spark, configure, arrivals):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    if arrivals == "too_many_to_ship":
        configure(BROADCAST_LIMIT_SETTING, 10)
    rng, start_ms = Random(6), 200
    arrival_minutes = [0 if arrivals == "one_burst" else i // 4 for i in range(1500)]
    if arrivals == "with_outlier":
        arrival_minutes[-5:] = [10**8] * 5
    event_times = [10 * i + rng.randrange(60) for i in range(1500)]
    rows = [
        (i, at(arrival_minutes[i]), event_ms) for i, event_ms in enumerate(event_times)
    ]
    events_df = create_df(
        spark, rows[::-1], "number bigint, received_at timestamp, event_ms bigint"
    )
    *running_max, final_max = accumulate(event_times, max)

    exact_clocks = collect_sorted_rows(
        with_exact_clock(events_df, ARRIVAL_ORDER), "number", "clock_ms"
    )
    assert exact_clocks == list(enumerate([None, *running_max]))
    clock_result = compute_event_clock(events_df, ARRIVAL_ORDER, 10, start_ms)
    floored_clocks = [
        max(clock_ms // 10 * 10, start_ms) for clock_ms in (0, *running_max, final_max)
    ]
    assert collect_sorted_rows(clock_result.events, "number", "clock_ms") == list(
        enumerate(floored_clocks[:-1])
    )
    assert clock_result.final_ms == floored_clocks[-1]
