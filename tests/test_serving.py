"""Test serving lookups with non-default parameters and boundary values."""

from __future__ import annotations

from math import inf, nan

import pytest

from fleetgauge import schemas
from fleetgauge.plans.load.overload import find_overload_episodes
from fleetgauge.plans.serving.lookups import get_latest_for_device, get_window_rows
from fleetgauge.plans.serving.requests import (
    build_top_n_responses,
    get_requested_top_lists,
)
from fleetgauge.plans.serving.top_lists import get_latest_top_n
from tests.support import at, create_df, collect_sorted_rows

LATEST_P95_BY_DEVICE = {
    "broken": nan,
    "runaway": inf,
    "device-9": 50.0,
    "device-10": 50.0,
    "unwritten": None,
}


@pytest.fixture
def metrics(spark):
    rows = [
        (device, None, at(2), value, None)
        for device, value in LATEST_P95_BY_DEVICE.items()
    ]
    rows += [
        (device, None, at(1), 60.0, at(99))
        for device in ("device-9", "unwritten", "gone")
    ]
    return create_df(spark, rows, schemas.METRICS_SCHEMA)


@pytest.mark.parametrize("n", [0, 3, 10, 2**31 - 1])
def test_top_n_breaks_ties_lexicographically_and_is_not_padded(metrics, n):
    expected_ranking = ["broken", "runaway", "device-9", "device-10"]
    actual = collect_sorted_rows(get_latest_top_n(metrics, n), "top_rank", "device_id")
    assert actual == list(enumerate(expected_ranking[:n], 1))


def test_top_n_responses_are_complete_across_page_boundaries(spark):
    metric_rows = [(f"device-{i}", None, at(0), float(i), None) for i in range(3000)]
    limits = [1, 1023, 1024, 1025, 2048, 2**31 - 1]
    requests = [(n, at(5), f"/metrics/top/{n}", None) for n in limits]
    responses_df = build_top_n_responses(
        create_df(spark, requests, schemas.REQUESTS_SCHEMA),
        create_df(spark, metric_rows, schemas.METRICS_SCHEMA),
    )
    assert collect_sorted_rows(
        responses_df, "request_id", "top_rank", "percentile95"
    ) == [(n, rank, 3000 - rank) for n in limits for rank in range(1, min(n, 3000) + 1)]


def test_ranks_only_requested_windows_up_to_their_max_limit(spark):
    metric_rows = [
        (str(n), None, at(end), float(n), None) for n in range(1200) for end in range(3)
    ]
    requests_df = create_df(
        spark, [(at(0), 2), (at(0), 3), (at(1), 1100)], "window_end timestamp, n int"
    )
    top_n_df = get_requested_top_lists(
        requests_df,
        create_df(spark, metric_rows, schemas.METRICS_SCHEMA),
        ["window_end"],
    )
    assert collect_sorted_rows(top_n_df.groupBy("window_end").count()) == [
        (at(0), 3),
        (at(1), 1100),
    ]


def test_top_n_rejects_negative_limit(metrics):
    with pytest.raises(ValueError, match="negative"):
        get_latest_top_n(metrics, -1)


def test_device_lookup_returns_latest_window_even_if_p95_is_null(metrics):
    result_df = get_latest_for_device(metrics, "unwritten")
    assert collect_sorted_rows(result_df, "window_end", "percentile95") == [
        (at(2), None)
    ]


@pytest.mark.parametrize("device_id", ["Device-9", "device-9 ", ""])
def test_device_lookup_requires_exact_id_match(metrics, device_id):
    assert get_latest_for_device(metrics, device_id).isEmpty()


def test_missing_window_returns_no_rows(metrics):
    assert get_window_rows(metrics, at(3)).isEmpty()


def test_overload_threshold_is_configurable(metrics):
    actual = collect_sorted_rows(
        find_overload_episodes(metrics, threshold=50),
        "device_id",
        "window_count",
        "ongoing",
    )
    assert actual == [
        ("device-10", 1, True),
        ("device-9", 2, True),
        ("gone", 1, False),
        ("unwritten", 1, False),
    ]
