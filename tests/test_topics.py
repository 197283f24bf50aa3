"""Tests for topic repartitioning and consumer lag monitoring."""

from __future__ import annotations

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from fleetgauge.cli import main
from fleetgauge.functions.partitioning import producer_partition
from fleetgauge.plans.ingest import consumer_lag, repartition
from fleetgauge.sources.dataset import Dataset
from tests.support import at, create_df, collect_sorted_rows

ARRIVALS_SCHEMA = "topic_partition int, received_at timestamp"


def reference_kafka_partition(key, num_partitions=24):
    """Return the Kafka partition for a key, computing MurmurHash2 one 32-bit word at a time."""
    data, multiplier = key.encode(), 0x5BD1E995
    state = 0x9747B28C ^ len(data)
    for start in range(0, len(data), 4):
        word = int.from_bytes(data[start : start + 4], "little")
        if start + 4 <= len(data):
            word = word * multiplier % 2**32
            state = (state * multiplier ^ (word ^ word >> 24) * multiplier) % 2**32
        else:
            state = (state ^ word) * multiplier % 2**32
    state = (state ^ state >> 13) * multiplier % 2**32
    return (state ^ state >> 15) % 2**31 % num_partitions


def extract_device_id(payload):
    try:
        device_id = json.loads(payload, parse_constant=int)["deviceId"]
    except (KeyError, TypeError, ValueError):
        return None
    return device_id if isinstance(device_id, str) else None


def test_producer_partition_matches_kafka_partitioner(spark):
    keys = ["", "a", "ab", "abc", "abcd", "device-7", "é🌡\x00", "ÿ" * 151]
    df = create_df(spark, [(key,) for key in [*keys, None]], "key string")
    result = dict(
        collect_sorted_rows(df.select("key", producer_partition("key", 1000)))
    )
    assert result == {key: reference_kafka_partition(key, 1000) for key in keys} | {
        None: None
    }
    assert reference_kafka_partition("device-7") == 3


def test_repartition_assigns_offsets_in_arrival_order(spark, odd_dir, any_group_size):
    columns = ("received_at", "message_id", "topic_partition", "message_key", "payload")
    expected, next_offsets = [], Counter()
    for ts, message_id, old_partition, key, payload in collect_sorted_rows(
        Dataset(spark, odd_dir).messages(), *columns
    ):
        key = key if extract_device_id(payload) is None else extract_device_id(payload)
        new_partition = (
            old_partition % 24 if key is None else reference_kafka_partition(key)
        )
        expected.append(
            (message_id, key, new_partition, next_offsets[new_partition], ts, payload)
        )
        next_offsets[new_partition] += 1
    assert collect_sorted_rows(
        repartition.repartition_topic_job(spark, odd_dir)
    ) == sorted(expected)


def test_repartition_of_empty_topic_is_empty(spark, empty_dir):
    assert repartition.repartition_topic_job(spark, empty_dir).isEmpty()


def test_repartition_does_not_publish_incomplete_output(
    spark, odd_dir, tmp_path, monkeypatch
):
    messages = Dataset(spark, odd_dir).messages()
    target = f"{tmp_path}/new"
    original_route = repartition.route
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="exactly once"
    ):
        patch.setattr(
            repartition, "route", lambda *args: original_route(*args).limit(5)
        )
        repartition.repartition_messages(messages, target)
    assert not Path(target).exists()

    main(
        [
            "repartition",
            f"--source={odd_dir}/device_messages.parquet",
            f"--target={target}",
        ]
    )
    assert (
        repartition.repartition_messages(messages, target).count() == messages.count()
    )
    with pytest.raises(ValueError, match="another number"):
        repartition.repartition_messages(messages, target, partitions=48)


def test_consumer_lag_matches_brute_force(spark, tmp_path, any_group_size):
    rng = Random(9)
    arrivals_by_partition = [
        sorted(at(rng.randrange(1600) / 160) for _ in range(n)) for n in (900, 5)
    ]
    commits = [
        (
            "main",
            partition,
            at(minute),
            rng.randint(0, sum(ts <= at(minute) for ts in arrivals)),
        )
        for minute in (1.5, 1.75, 4, 7.2)
        for partition, arrivals in enumerate(arrivals_by_partition)
    ]
    expected = []
    for check_time in map(at, range(2, 11)):
        for partition, arrivals in enumerate(arrivals_by_partition):
            end_offset = sum(ts <= check_time for ts in arrivals)
            offset = [
                c[3] for c in commits if c[1] == partition and c[2] <= check_time
            ][-1]
            lag_ms = (
                (check_time - arrivals[offset]) // timedelta(milliseconds=1)
                if offset < end_offset
                else 0
            )
            expected.append(
                (
                    check_time,
                    partition,
                    end_offset,
                    offset,
                    end_offset - offset,
                    lag_ms,
                    lag_ms > 120_000,
                )
            )

    alerts = consumer_lag.lag_alert_table(spark, f"{tmp_path}/alerts")
    result = consumer_lag.monitor_consumer_lag(
        create_df(
            spark,
            [
                (p, ts)
                for p, arrivals in enumerate(arrivals_by_partition)
                for ts in arrivals
            ],
            ARRIVALS_SCHEMA,
        ),
        create_df(
            spark, [*commits, ("other", 0, at(0), 900)], consumer_lag.COMMITS_SCHEMA
        ),
        "main",
        alerts,
        timedelta(minutes=2),
    )
    assert collect_sorted_rows(result) == expected
    assert collect_sorted_rows(alerts.read(), *result.columns) == [
        row for row in expected if row[-1]
    ]


def test_consumer_lag_skips_group_without_commits(spark, odd_dir, tmp_path):
    commits = create_df(spark, [("other", 0, at(0), 1)], consumer_lag.COMMITS_SCHEMA)
    commits.write.parquet(f"{tmp_path}/commits")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("commits", "alerts", "output")
    ]
    main(
        [
            "lag",
            f"--messages={odd_dir}/device_messages.parquet",
            "--group-id=main",
            *path_args,
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/output").isEmpty()
