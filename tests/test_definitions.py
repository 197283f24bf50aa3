"""Check each query against its reference SQL on regular, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from fleetgauge.catalog import discover_entry_points
from fleetgauge.definitions import bounds_of, definition_of
from fleetgauge.operators.skew import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING
from fleetgauge.streaming.replay import DELIVERIES_SETTING
from tests.comparison import assert_matches_sql
from tests.odd_tables import DEVICES

QUERIES = discover_entry_points()

# These queries have no unique result to compare with SQL; other modules test their properties.
QUERIES_WITHOUT_SQL = {
    "cluster_load_profiles",
    "detect_load_anomalies",
    "device_digest_centroids",
    "encode_readings_json",
    "fleet_daily_centroids",
    "repartition_topic_job",
    "stream_heavy_devices",
}
QUERIES_WITH_SQL = sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL)
HOT_KEY_QUERIES = [
    "classify_reading_lateness",
    "cpu_p95_stream_job",
    "device_baseline_clipped",
    "device_delay_profile",
    "hottest_devices_now",
    "lateness_loss_windows",
    "metrics_change_feed",
    "rebuild_window_layout",
    "reconcile_late_job",
    "result_freshness",
    "serve_device_requests",
    "serve_live_store_job",
    "serve_top_requests",
    "sliding_p95_exact",
    "sliding_quantiles_approx",
    "stored_p95_audit",
    "stream_dedupe_readings",
    "stream_overload_alerts",
    "stream_window_revisions",
    "window_revision_summary",
]
BROADCAST_QUERIES = [
    "reconcile_late_job",
    "sliding_p95_with_lateness",
    "stored_p95_audit",
    "stream_top_devices_index",
    "too_late_stream_job",
]
MANY_HOT_GROUPS_QUERIES = [
    "sliding_p95_exact",
    "sliding_quantiles_approx",
    "stored_p95_audit",
]

# Scenario name -> (data directory fixture, session settings, queries to run).
SCENARIOS = {
    "ordinary": ("small_dir", {}, QUERIES_WITH_SQL),
    "odd": ("odd_dir", {DELIVERIES_SETTING: 3}, QUERIES_WITH_SQL),
    "empty": ("empty_dir", {}, QUERIES_WITH_SQL),
    "hot": ("odd_dir", {GROUP_LIMIT_SETTING: 2}, HOT_KEY_QUERIES),
    "hot_by_device": (
        "odd_dir",
        {GROUP_LIMIT_SETTING: 2, BROADCAST_LIMIT_SETTING: len(set(DEVICES))},
        MANY_HOT_GROUPS_QUERIES,
    ),
    "shuffled": (
        "odd_dir",
        {GROUP_LIMIT_SETTING: 20, BROADCAST_LIMIT_SETTING: 0},
        BROADCAST_QUERIES,
    ),
}


def get_reference_sql(name):
    for loader in (definition_of, bounds_of):
        with suppress(FileNotFoundError):
            return loader(QUERIES[name])
    return None


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected comparisons concurrently, since query planning dominates their runtime."""

    def run_comparison(name, data_dir, settings):
        session = spark.newSession()
        for option, value in settings.items():
            session.conf.set(option, str(value))
        assert_matches_sql(
            QUERIES[name](session, data_dir), get_reference_sql(name), data_dir
        )

    selected_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for item in selected_items:
            scenario, name = (
                item.callspec.params["scenario"],
                item.callspec.params["name"],
            )
            fixture_name, settings, _ = SCENARIOS[scenario]
            data_dir = request.getfixturevalue(fixture_name)
            futures[scenario, name] = pool.submit(
                run_comparison, name, data_dir, settings
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(QUERIES_WITHOUT_SQL - {"repartition_topic_job"})
)
def test_queries_without_sql_handle_empty_and_edge_case_data(
    spark, empty_dir, odd_dir, name
):
    assert QUERIES[name](spark, empty_dir).isEmpty()
    assert not QUERIES[name](spark, odd_dir).toArrow().to_pandas().isna().any(axis=None)


@pytest.mark.parametrize(
    "wrong_sql",
    [
        "SELECT 1 AS id, 3.0::DOUBLE AS b",
        "SELECT 1::BIGINT AS id, 2.0::DOUBLE AS b",
        "SELECT unnest([1, 1]) AS id, 2.0::DOUBLE AS b",
        "SELECT 1 AS id, 2.5 AS b_low, 3.0 AS b_high",
    ],
)
def test_sql_comparison_detects_mismatches(spark, empty_dir, wrong_sql):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql("SELECT 1 AS id, 2.0D AS b"), wrong_sql, empty_dir)
