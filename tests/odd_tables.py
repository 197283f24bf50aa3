"""Generate small edge-case tables with nulls, duplicates, ties and boundary timestamps.

All data is synthetic, including the malformed payloads.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import epoch_ms, payload

DEVICES = [
    *["device-7"] * 7,
    *["device-9", "device-10", "Device-7", "device-7 ", "", "12", 'a"b\\c', "x/y}"],
    *["z\u00e4hler", "za\u0308hler", "\uff44ev", "\U0001f321"],
]
USAGES = [
    0.0,
    -0.0,
    -1.0,
    79.999,
    80.0,
    90.0,
    100.0,
    100.0,
    4000.5,
    1e-7,
    nan,
    inf,
    -inf,
    None,
]
BAD_TIMESTAMPS = [
    None,
    -1,
    0,
    1,
    59_999,
    1_741_560_000,
    4_000_000_000_000,
    1_741_560_000_000_000,
]
BAD_PAYLOADS = [
    *["", "null", "{}", "[]", "reboot", '{"deviceId":"d","timestamp":17'],
    '{"deviceId":7,"timestamp":1741640000000,"cpuUsage":1}',
    '{"deviceId":"d","timestamp":"1741640000000","cpuUsage":1}',
    '{"deviceId":"d","timestamp":1741640000000.0,"cpuUsage":1}',
    '{"deviceId":"d","timestamp":1741640000000,"cpuUsage":"41.5"}',
    '{"deviceId":"d","timestamp":1741640000000,"cpuUsage":[1],"":true}',
    '{"deviceid":"d","timestamp":1741640000000,"cpuUsage":1}',
    '{"deviceId":"d","timestamp":1741640000000,"cpuUsage":1} and more',
    '{"inner":{"deviceId":"d","timestamp":1741640000000,"cpuUsage":1}}',
]
REQUEST_PATHS = [
    *[
        f"/metrics/devices/{device}"
        for device in (*DEVICES, "unknown", "device-7/", "device-7\n")
    ],
    *[
        f"/metrics/top/{n}"
        for n in (0, 1, 3, "007", 2**31 - 1, 2**31, -1, "", "3\n", "\u0663")
    ],
    *["/METRICS/TOP/3", "/health"],
]

_MICROSECOND = timedelta(microseconds=1)
_MINUTE = timedelta(minutes=1)
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARRIVAL_FIELDS = {"topic_partition": pa.int32(), "received_at": _TIMESTAMP_TYPE}
_METRIC_FIELDS = {
    "device_id": pa.string(),
    "window_start": _TIMESTAMP_TYPE,
    "window_end": _TIMESTAMP_TYPE,
    "percentile95": pa.float64(),
    "last_updated": _TIMESTAMP_TYPE,
}
_SCHEMAS = {
    "device_readings": {"reading_id": pa.int64(), **_ARRIVAL_FIELDS}
    | {"device_id": pa.string(), "event_ms": pa.int64(), "cpu_usage": pa.float64()},
    "device_messages": {"message_id": pa.int64(), **_ARRIVAL_FIELDS}
    | {"message_key": pa.string(), "payload": pa.string()},
    "late_messages": {
        "letter_id": pa.int64(),
        **_ARRIVAL_FIELDS,
        "payload": pa.string(),
    },
    "metrics_by_device": _METRIC_FIELDS,
    "metrics_by_window": _METRIC_FIELDS,
    "metric_writes": {
        "write_id": pa.int64(),
        "written_at": _TIMESTAMP_TYPE,
        **_METRIC_FIELDS,
    },
    "api_requests": {"request_id": pa.int64(), "requested_at": _TIMESTAMP_TYPE}
    | {"request_path": pa.string(), "failure": pa.string()},
    "events": {
        "ts": pa.timestamp("us"),
        "event_type": pa.string(),
        "value": pa.float64(),
    },
}
_FIRST_WINDOW_END = datetime(2025, 3, 9, 22, 50, tzinfo=UTC)
_STORED_MINUTES = (0, 1, 2, 9, 10, 11, 69, 70, 71, 72, 73, 173, 174, 175, 176, 178)


def write(output_dir: Path, size: int = 400, seed: int = 0) -> str:
    """Write all tables and return the output directory. ``size`` scales the larger tables."""
    rng = Random(seed)
    readings = _generate_arrivals(rng, size, datetime(2025, 3, 9, 21, 30, tzinfo=UTC))
    message_rows = _generate_arrivals(
        rng, size, datetime(2025, 3, 10, 21, 30, tzinfo=UTC)
    )
    late_rows = readings[::20] + _generate_arrivals(
        rng, size // 8, datetime(2025, 3, 9, 23, tzinfo=UTC)
    )
    metric_rows = [
        _make_metric_row(rng, *key)
        for key in _make_stored_keys()
        if size and rng.random() < 0.9
    ]
    tables = {
        "device_readings": readings,
        "device_messages": [
            (
                *row[:3],
                rng.choice([row[3], row[3], None, "other"]),
                _encode_payload(rng, *row[3:]),
            )
            for row in message_rows
        ],
        "late_messages": [
            (letter_id, *row[1:3], _encode_payload(rng, *row[3:]) or "")
            for letter_id, row in enumerate(late_rows)
        ],
        "metrics_by_device": [row for row in metric_rows if rng.random() < 0.95],
        "metrics_by_window": [
            row if rng.random() < 0.6 else _make_metric_row(rng, row[0], row[2])
            for row in metric_rows
            if rng.random() < 0.95
        ],
        "metric_writes": _with_duplicates(
            [_write(rng, write_id) for write_id in range(size)]
        ),
        "api_requests": _with_duplicates(
            [_make_request_row(rng, request_id) for request_id in range(size)]
        ),
        "events": [
            (_random_naive_timestamp(rng, row[2]), row[3], row[5]) for row in readings
        ],
    }
    for name, rows in tables.items():
        schema = pa.schema(_SCHEMAS[name])
        records = [dict(zip(schema.names, row)) for row in rng.sample(rows, len(rows))]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_usage(rng: Random) -> float | None:
    return rng.choice(USAGES) if rng.random() < 0.3 else round(rng.uniform(0, 100), 1)


def _generate_arrivals(rng: Random, size: int, now: datetime) -> list[tuple]:
    rows = []
    for row_id in rng.sample(range(size), size):
        now += rng.choices([0, 1, 2, 10, 30], [200, 40, 10, 2, 2])[0] * _MINUTE
        lag_minutes = rng.choices(
            [0, 5, 6, 10, 25, 40, 90, -15], [50, 8, 8, 8, 8, 8, 2, 1]
        )[0]
        event_ms = (
            epoch_ms(now) - lag_minutes * 60_000 + rng.choice([0, 0, -1, 1, -30_000])
        )
        if rng.random() < 0.05:
            event_ms = rng.choice(BAD_TIMESTAMPS)
        event = (rng.choice([*DEVICES, None]), event_ms, _random_usage(rng))
        if rows and rng.random() < 0.2:
            event = rng.choice(rows[-30:])[3:]
        received_at = now + rng.choice([0, 0, 0, 1, -1]) * _MICROSECOND
        rows.append((row_id, rng.choice([0, 0, 1, 4]), received_at, *event))
    return rows


def _encode_payload(
    rng: Random, device_id: str | None, event_ms: int | None, usage: float | None
) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([*BAD_PAYLOADS, None])
    usage = usage if usage is None or abs(usage) < inf else "NaN"
    compact = {"separators": (",", ":"), "ensure_ascii": False}
    json_formats = [compact, {"indent": 1}, {"sort_keys": True}]
    return payload(device_id, event_ms, usage, **rng.choice(json_formats))


def _random_naive_timestamp(rng: Random, timestamp: datetime) -> datetime | None:
    pre_epoch = datetime(1969, 12, 31, 23, 59)
    return rng.choice([None, pre_epoch, *[timestamp.replace(tzinfo=None)] * 9])


def _make_stored_keys() -> list[tuple[str, datetime]]:
    window_ends = [_FIRST_WINDOW_END + minutes * _MINUTE for minutes in _STORED_MINUTES]
    return [
        (device_id, end) for device_id in sorted(set(DEVICES)) for end in window_ends
    ]


def _make_metric_row(rng: Random, device_id: str, window_end: datetime) -> tuple:
    window_start = rng.choice([window_end - 30 * _MINUTE] * 4 + [None])
    last_updated = (
        window_end
        + rng.choice([0, 5, 10, 12]) * _MINUTE
        + rng.choice([0, -1]) * _MICROSECOND
    )
    return (
        device_id,
        window_start,
        window_end,
        _random_usage(rng),
        rng.choice([last_updated] * 4 + [None]),
    )


def _write(rng: Random, write_id: int) -> tuple:
    minute = rng.randrange(12)
    window_end = _FIRST_WINDOW_END + rng.choice([0, 175, 175 + minute // 2]) * _MINUTE
    written_at = _FIRST_WINDOW_END + (200 + minute) * _MINUTE
    return write_id, written_at, *_make_metric_row(rng, rng.choice(DEVICES), window_end)


def _make_request_row(rng: Random, request_id: int) -> tuple:
    requested_at = _FIRST_WINDOW_END + rng.randrange(0, 200, 5) * _MINUTE
    requested_at -= rng.randrange(2) * _MICROSECOND
    return (
        request_id,
        requested_at,
        rng.choice(REQUEST_PATHS),
        rng.choice([None] * 6 + ["", "timed out"]),
    )


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[::7]
