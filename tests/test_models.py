"""Test the invariants and accuracy of digests and ML models, which have no unique correct output."""

from __future__ import annotations

from collections import defaultdict
from math import pi, sin
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from fleetgauge.operators import centroids
from fleetgauge.operators.skew import GROUP_LIMIT_SETTING
from fleetgauge.plans.load.anomalies import find_anomalous_windows
from fleetgauge.plans.load.forecast import (
    TRAIN_BEFORE,
    backtest,
    forecast_hourly_p95,
    predict_next_hour,
)
from fleetgauge.plans.load.profiles import (
    cluster_load_profiles,
    cluster_profiles,
    build_daily_profiles,
)
from fleetgauge.plans.percentiles.digests import (
    device_digest_centroids,
    fleet_daily_centroids,
)
from fleetgauge.sources.dataset import Dataset
from tests.support import (
    EPOCH,
    at,
    epoch_ms,
    create_df,
    percentile,
    collect_sorted_rows,
)

EVENTS_SCHEMA = "device_id string, event_ms bigint, cpu_usage double"


def group_usage_by(spark, data_dir, key_fn):
    groups = defaultdict(list)
    readings_df = Dataset(spark, data_dir).valid_readings()
    for device, event_ms, usage in collect_sorted_rows(
        readings_df, "device_id", "event_ms", "cpu_usage"
    ):
        groups[key_fn(device, event_ms)].append(usage)
    return groups


def assert_digest_accurate(digest, values):
    means = np.array(digest.means)
    weights = np.array(digest.weights)
    count = len(values)
    assert (digest.min_usage, digest.max_usage) == (min(values), max(values))
    assert 1 <= len(means) == len(weights) <= 200
    assert np.all(np.diff([digest.min_usage, *means, digest.max_usage]) >= 0)
    assert weights.sum() == digest.sample_count == count
    assert 1 <= weights.min() <= weights.max() <= max(1, count / 10)
    assert np.average(means, weights=weights) == pytest.approx(
        np.mean(values), abs=1e-6
    )
    estimated_p95 = means[np.argmax(100 * np.cumsum(weights) >= 95 * count)]
    assert (
        percentile(values, 0.93) - 1e-9
        <= estimated_p95
        <= percentile(values, 0.97) + 1e-9
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("group_limit", [10**6, 700])
def test_device_digests_are_accurate(request, spark, configure, tables, group_limit):
    configure(GROUP_LIMIT_SETTING, group_limit)
    data_dir = request.getfixturevalue(tables)
    usage_by_device = group_usage_by(spark, data_dir, lambda device, _: device)
    digests = device_digest_centroids(spark, data_dir).collect()
    assert sorted(digest.device_id for digest in digests) == sorted(usage_by_device)
    for digest in digests:
        assert_digest_accurate(digest, usage_by_device[digest.device_id])


def test_hot_groups_use_minimum_number_of_salt_buckets(spark, configure, monkeypatch):
    configure(GROUP_LIMIT_SETTING, 30)
    df = spark.range(300 * 100).selectExpr(
        "id", "id % 300 AS key", "double(id) AS value"
    )
    original_compress = centroids._compress
    bucket_counts = []

    def compress_spy(points, keys, compression):
        if "_piece" in keys:
            bucket_counts.append(points.select(keys).distinct().count())
        return original_compress(points, keys, compression)

    monkeypatch.setattr(centroids, "_compress", compress_spy)
    digests_df = centroids.build_digests(df, ["key"], "value", "id")
    assert collect_sorted_rows(digests_df, "sample_count") == [(100,)] * 300
    assert bucket_counts == [300 * 4]


def test_merged_digests_are_accurate_with_smaller_tail_centroids(spark, medium_dir):
    usage_by_day = group_usage_by(
        spark, medium_dir, lambda _, event_ms: event_ms // DAY_MS
    )
    digests = fleet_daily_centroids(spark, medium_dir).collect()
    assert len(digests) == len(usage_by_day)
    for digest in digests:
        assert_digest_accurate(
            digest, usage_by_day[(digest.event_date - EPOCH.date()).days]
        )
    weights = max(digests, key=lambda digest: digest.sample_count).weights
    assert 10 * max(weights[0], weights[-1]) < weights[len(weights) // 2]


def test_forecast_beats_naive_baseline_on_holdout_data(spark, medium_dir):
    forecast_df = forecast_hourly_p95(spark, medium_dir)
    actual, previous, predicted = np.array(
        collect_sorted_rows(forecast_df, "actual_p95", "previous_p95", "predicted_p95")
    ).T
    assert len(actual) >= 500
    assert np.linalg.norm(predicted - actual) <= 0.9 * np.linalg.norm(previous - actual)


def test_forecast_does_not_leak_future_data(spark, small_dir):
    readings_df = Dataset(spark, small_dir).valid_readings()
    cutoff_ms = epoch_ms(TRAIN_BEFORE) + HOUR_MS
    perturbed_df = readings_df.withColumn(
        "cpu_usage",
        F.when(F.col("event_ms") >= cutoff_ms, 3.0).otherwise(F.col("cpu_usage")),
    )
    original_predictions, perturbed_predictions = (
        collect_sorted_rows(
            backtest(df).filter(F.unix_millis("hour_start") <= cutoff_ms),
            *("device_id", "hour_start", "predicted_p95"),
        )
        for df in (readings_df, perturbed_df)
    )
    assert original_predictions
    assert perturbed_predictions == [
        (*row[:2], pytest.approx(row[2])) for row in original_predictions
    ]


def test_live_forecast_matches_backtest(spark, small_dir):
    readings_df = Dataset(spark, small_dir).valid_readings()
    zero_delay_df = readings_df.withColumn(
        "received_at", F.timestamp_millis("event_ms")
    )
    live_df = predict_next_hour(zero_delay_df, now=TRAIN_BEFORE)
    backtest_rows = collect_sorted_rows(
        backtest(zero_delay_df).filter(F.col("hour_start") == TRAIN_BEFORE),
        *live_df.columns,
    )
    forecasts = {row[0]: row for row in collect_sorted_rows(live_df)}
    assert backtest_rows
    assert [forecasts[row[0]] for row in backtest_rows] == [
        (*r[:3], pytest.approx(r[3])) for r in backtest_rows
    ]


def test_forecast_covers_all_active_devices_one_minute_past_the_hour(spark, medium_dir):
    now_ms = epoch_ms(TRAIN_BEFORE) + MINUTE_MS
    received_ms = F.unix_millis("received_at")
    readings_df = (
        Dataset(spark, medium_dir).valid_readings().filter(received_ms < now_ms)
    )
    active_df = (
        readings_df.filter(received_ms >= now_ms - HOUR_MS)
        .select("device_id")
        .distinct()
    )
    assert collect_sorted_rows(
        predict_next_hour(readings_df).dropna(), "device_id"
    ) == collect_sorted_rows(active_df)


def test_clusters_have_lower_inertia_than_mean_load_quartiles(spark, medium_dir):
    rows = cluster_load_profiles(spark, medium_dir).collect()
    device_usage = group_usage_by(spark, medium_dir, lambda device, _: device)
    hourly_usage = group_usage_by(
        spark, medium_dir, lambda device, event_ms: (device, event_ms // HOUR_MS % 24)
    )
    devices = [row.device_id for row in rows]
    profiles = np.array(
        [
            [np.mean(hourly_usage[d, h] or device_usage[d]) for h in range(24)]
            for d in devices
        ]
    )
    assert sorted(devices) == sorted(device_usage)
    assert np.allclose([row.profile for row in rows], profiles)

    def compute_squared_distances(labels):
        centres = np.array(
            [profiles[labels == label].mean(axis=0) for label in range(4)]
        )
        distances = ((profiles[:, None] - centres) ** 2).sum(axis=2)
        return distances[np.arange(len(labels)), labels], distances.min(axis=1)

    assigned_dist, nearest_dist = compute_squared_distances(
        np.array([row.cluster_id for row in rows])
    )
    assert np.allclose([row.distance for row in rows], assigned_dist)
    assert np.mean(assigned_dist == nearest_dist) >= 0.95
    load_quartiles = (
        np.argsort(np.argsort([np.mean(device_usage[d]) for d in devices]))
        * 4
        // len(devices)
    )
    assert (
        assigned_dist.sum() <= 0.8 * compute_squared_distances(load_quartiles)[0].sum()
    )


@pytest.mark.parametrize("levels", [[5.0, 5.0], [5.0, 6.0, 7.0]])
def test_fewer_devices_than_clusters(spark, levels):
    readings = [(f"device-{i}", 1, level) for i, level in enumerate(levels)]
    clustered_df = cluster_profiles(
        build_daily_profiles(create_df(spark, readings, EVENTS_SCHEMA))
    )
    assert collect_sorted_rows(clustered_df, "device_id", "distance") == [
        (row[0], 0.0) for row in readings
    ]


def test_flags_injected_anomalies_but_not_daily_seasonality(spark):
    rng, rows = Random(8), []
    spike_minute = 3 * 1440 + 600
    drop_minute = 4 * 1440 + 360
    for minute in range(0, 7 * 1440, 5):
        window_start = minute // 30 * 30
        levels = {
            "quiet": 35 if window_start == spike_minute else 10,
            "wavy": (
                5
                if window_start == drop_minute
                else 50 + 30 * sin(2 * pi * minute / 1440)
            ),
            "nightly backup": 95 if window_start % 1440 == 120 else 20,
        }
        rows += [
            (d, epoch_ms(at(minute)), rng.gauss(level, 2))
            for d, level in levels.items()
        ]
    anomalies_df = find_anomalous_windows(create_df(spark, rows, EVENTS_SCHEMA))
    assert collect_sorted_rows(
        anomalies_df, "device_id", "window_start", "direction"
    ) == [
        ("quiet", at(spike_minute), "above"),
        ("wavy", at(drop_minute), "below"),
    ]


def test_anomaly_detection_scores_sparse_data(spark):
    rows = [("rare", epoch_ms(at(200 * n)), 90.0 if n == 3 else 10.0) for n in range(7)]
    readings_df = create_df(spark, rows, EVENTS_SCHEMA)
    assert find_anomalous_windows(readings_df, flag_from=0).count() == len(rows)
    assert collect_sorted_rows(
        find_anomalous_windows(readings_df), "window_start", "sample_count"
    ) == [(at(600), 1)]
