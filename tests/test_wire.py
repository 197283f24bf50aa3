"""Test that the decoder accepts exactly what a strict JSON parser does, using synthetic data."""

from __future__ import annotations

import json
from math import isfinite
from random import Random

from fleetgauge.operators.decoding import decode
from fleetgauge.plans.ingest.events import encode_readings_json, reading_quality_report
from fleetgauge.plans.ingest.topic_audit import profile_payload_fields
from fleetgauge.sources.dataset import Dataset
from tests.odd_tables import BAD_PAYLOADS
from tests.support import create_df, payload, collect_sorted_rows

COMPACT_PAYLOAD = '{"deviceId":"device-7","timestamp":1741640000123,"cpuUsage":41.5}'
EDGE_CASE_PAYLOADS = [
    *BAD_PAYLOADS,
    *[
        None,
        f" \n{COMPACT_PAYLOAD}\t",
        COMPACT_PAYLOAD * 2,
        f"{COMPACT_PAYLOAD},{COMPACT_PAYLOAD}",
        f"[{COMPACT_PAYLOAD}]",
        f"{COMPACT_PAYLOAD}]",
    ],
    f'{COMPACT_PAYLOAD},{{"closing":"."}}]}}',
    COMPACT_PAYLOAD.replace('"', "'"),
    COMPACT_PAYLOAD.replace("}", ",}"),
    COMPACT_PAYLOAD.replace("}", ',"note":{"a":1,"a":[{"b":"}"}]}}'),
    COMPACT_PAYLOAD.replace("}", f',"log":"{"x" * 50_000}"}}'),
    COMPACT_PAYLOAD.replace("}", ',"log":"' + '\\"' * 20_000 + '"}'),
    COMPACT_PAYLOAD.replace('"device-7"', "1e999"),
    COMPACT_PAYLOAD.replace("deviceId", "device\\u0049d"),
    *[
        COMPACT_PAYLOAD.replace("device-7", device_id)
        for device_id in ("", "a\tb", "\\ud83c\\udf21", ":,}", "\\q")
    ],
    *[
        COMPACT_PAYLOAD.replace("41.5", cpu_usage)
        for cpu_usage in (
            "41",
            "4.1E1",
            "-0.0",
            "041",
            "4.",
            ".5",
            "+1",
            "NaN",
            "1e999",
            "true",
        )
    ],
    *[
        COMPACT_PAYLOAD.replace("1741640000123", event_ms)
        for event_ms in (
            "0",
            "1",
            "01",
            "1e3",
            "3999999999999",
            "4000000000000",
            "9" * 30,
            "null",
        )
    ],
]


def reference_decode(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "malformed"
    if type(parsed) is not dict:
        return "malformed"
    device_id, event_ms, cpu_usage = (
        parsed.get(field) for field in ("deviceId", "timestamp", "cpuUsage")
    )
    if type(device_id) is not str:
        return "bad_device"
    if type(event_ms) is not int or not 0 < event_ms < 4e12:
        return "bad_timestamp"
    if type(cpu_usage) not in (int, float) or not isfinite(cpu_usage):
        return "bad_usage"
    return device_id, event_ms, float(cpu_usage)


def assert_decodes_like_python(spark, payloads):
    decoded_df = decode(
        create_df(spark, list(enumerate(payloads)), "number int, payload string")
    )
    rows = collect_sorted_rows(
        decoded_df, "number", "reason", "device_id", "event_ms", "cpu_usage"
    )
    actual = [
        (payloads[index], reason or tuple(event)) for index, reason, *event in rows
    ]
    assert actual == [(text, reference_decode(text)) for text in payloads]


def test_decode_matches_reference_on_edge_cases(spark):
    assert_decodes_like_python(spark, EDGE_CASE_PAYLOADS)


def test_decode_matches_reference_on_fuzzed_payloads(spark):
    rng, payloads = Random(1), []
    nested_payload = COMPACT_PAYLOAD.replace(
        "{", '{"link":{"timestamp":5,"tags":["a",null]},'
    )
    for _ in range(20_000):
        text = rng.choice(
            [COMPACT_PAYLOAD, nested_payload, payload('é"\\', 17, 1e-7, indent=1)]
        )
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *'{}[]",:\\ \n-+.e01sn'])
            text = text[:start] + replacement + text[start + rng.choice([0, 1, 1, 5]) :]
        payloads.append(text)
    assert_decodes_like_python(spark, payloads)


def test_duplicate_json_key_decodes_to_either_value(spark):
    text = COMPACT_PAYLOAD.replace("}", ',"cpuUsage":7}')
    assert decode(create_df(spark, [(text,)], "payload string")).first().cpu_usage in (
        41.5,
        7,
    )


def test_profile_classifies_numeric_overflow_as_number(spark):
    text = r"""{"big": 1e999, "negative": -1e999, "word": "Infinity", "quoted": "Infinity\""}"""
    profile_df = profile_payload_fields(
        create_df(spark, [(None, text)], "received_at timestamp, payload string")
    )
    assert dict(collect_sorted_rows(profile_df, "member_name", "json_type")) == {
        "big": "number",
        "negative": "number",
        "word": "string",
        "quoted": "string",
    }


def test_encoded_readings_round_trip(spark, odd_dir, tmp_path):
    messages = collect_sorted_rows(
        encode_readings_json(spark, odd_dir, f"{tmp_path}/out")
    )
    readings_df = Dataset(spark, odd_dir).valid_readings()
    assert [
        (reading_id, key, list(json.loads(text).items()))
        for reading_id, key, text in messages
    ] == [
        (
            reading_id,
            device_id,
            [("deviceId", device_id), ("timestamp", event_ms), ("cpuUsage", cpu_usage)],
        )
        for reading_id, _, _, device_id, event_ms, cpu_usage in collect_sorted_rows(
            readings_df
        )
    ]
    assert collect_sorted_rows(spark.read.text(f"{tmp_path}/out")) == sorted(
        (row[2],) for row in messages
    )


def test_quality_report_defect_counts_match_quarantined_rows(spark, odd_dir, tmp_path):
    hourly_rows = reading_quality_report(spark, odd_dir, f"{tmp_path}/out").collect()
    quarantine_counts_df = (
        spark.read.parquet(f"{tmp_path}/out").groupBy("defect").count()
    )
    assert collect_sorted_rows(quarantine_counts_df) == [
        (defect, sum(row[defect] for row in hourly_rows))
        for defect in ("bad_device", "bad_time", "bad_usage")
    ]
