"""Test the physical plan properties that determine how jobs scale to large tables."""

from __future__ import annotations

import re

import pytest

from fleetgauge.functions.rows import encode_sort_key
from fleetgauge.operators.decoding import decode_valid_events
from fleetgauge.operators.event_clock import compute_event_clock
from fleetgauge.operators.writes import net_writes
from fleetgauge.plans.percentiles.windowed import sliding_p95_exact
from fleetgauge.plans.serving.lookups import device_latest_lookup
from fleetgauge.plans.serving.top_lists import top_devices_latest_window
from fleetgauge.plans.upkeep.upserts import last_writes
from fleetgauge.schemas import READING_ORDER
from fleetgauge.sources.dataset import Dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_sliding_windows_prune_columns_and_shuffle_once(spark, small_dir, plan_of):
    plan = plan_of(sliding_p95_exact(spark, small_dir))
    assert (
        "ReadSchema: struct<device_id:string,event_ms:bigint,cpu_usage:double>" in plan
    )
    assert "GreaterThan(event_ms,0)" in plan
    assert count_shuffles(plan) == 1


def test_event_clock_does_not_shuffle_events(spark, small_dir, plan_of):
    clock_result = compute_event_clock(
        Dataset(spark, small_dir).valid_readings(), READING_ORDER, 60_000
    )
    plan = plan_of(clock_result.events)
    assert count_shuffles(plan) == 0
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("fold", [net_writes, last_writes])
def test_writes_are_aggregated_without_sorting(spark, small_dir, plan_of, fold):
    assert "Sort" not in plan_of(fold(Dataset(spark, small_dir).writes()))


def test_sort_keys_preserve_order_for_extreme_values(spark):
    timestamps_us = [
        None,
        -(6 * 10**16),
        -1,
        0,
        25 * 10**16,
        25 * 10**16 + 1,
        2**63 - 1,
    ]
    sequence_numbers = [-(2**63), 1 - 2**63, -1, 0, 2**63 - 2, 2**63 - 1]
    pairs = [(ts, seq) for ts in timestamps_us for seq in sequence_numbers]
    df = spark.createDataFrame(pairs, "us bigint, number bigint")
    df = df.selectExpr("timestamp_micros(us) AS time", "number")
    sort_keys = [
        row[0] for row in df.select(encode_sort_key("time", "number")).collect()
    ]
    assert sort_keys == sorted(set(sort_keys))


def test_payload_is_parsed_once_without_python_udfs(spark, small_dir, plan_of):
    plan = plan_of(
        decode_valid_events(Dataset(spark, small_dir).messages()).filter(
            "cpu_usage > 50"
        )
    )
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_device_lookup_pushes_filter_down_to_every_version_scan(
    spark, odd_dir, tmp_path, plan_of
):
    dataset = Dataset(spark, odd_dir)
    dataset.working_copies(str(tmp_path)).upsert(net_writes(dataset.writes()))
    plan = plan_of(device_latest_lookup(spark, str(tmp_path), "device-9"))
    assert plan.count("EqualTo(device_id,device-9)") == plan.count("ReadSchema") > 0
    assert "TakeOrderedAndProject" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        top_devices_latest_window(spark, small_dir)
    )
