"""Event-level tests for the p95 streaming job and window views, including restarts and failures."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge import JobSettings, Lateness, Windows, schemas
from fleetgauge.operators import chunks, firings, panes, sweep
from fleetgauge.operators.panes import CELLS, as_points
from fleetgauge.operators.skew import GROUP_LIMIT_SETTING
from fleetgauge.operators.writes import net_writes
from fleetgauge.plans.lateness.outcomes import (
    classify_reading_outcomes,
    compute_served_percentiles,
)
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.tables import BatchLog
from fleetgauge.streaming import live_windows, window_views
from fleetgauge.streaming.consumer import list_obsolete_state
from fleetgauge.streaming.intake import archive_table
from fleetgauge.streaming.p95_job import JobOutputs, start_p95_job
from fleetgauge.streaming.replay import DELIVERIES_SETTING, replay
from tests.support import (
    ManualFileTopic,
    at,
    epoch_ms,
    create_df,
    payload,
    percentile,
    collect_sorted_rows,
)

# In arrival order. The second event advances the event clock to 01:00, and the last to 03:20.
EVENTS = [
    ("d-1", epoch_ms(at(30)), 10.0),
    ("d-1", epoch_ms(at(60)), 20.0),
    ("d-1", epoch_ms(at(40.5)), 99.0),
    ("d-1", epoch_ms(at(20)), 77.0),
    ("d-1", epoch_ms(at(21)) - 1, 78.0),
    ("d-1", epoch_ms(at(21)), 55.0),
    ("d-2", epoch_ms(at(58)), 33.0),
    ("d-2", epoch_ms(at(200)), 0.0),
]
READINGS = [(i, 0, at(300 + i), *event) for i, event in enumerate(EVENTS)]
MESSAGES = [(*reading[:4], payload(*reading[3:])) for reading in READINGS]
# The payload is intentionally invalid JSON.
MALFORMED_MESSAGE = (99, 0, at(399), None, "junk")
# Thirty devices that each report usage values 1 to 40 within one minute.
BUSY_DEVICES = [f"d-{i:02}" for i in range(30)]
BUSY_EVENTS = [
    (d, epoch_ms(at(0)), float(usage)) for usage in range(1, 41) for d in BUSY_DEVICES
]
METRIC_COLUMNS = schemas.METRIC_COLUMNS
RESULT_COLUMNS = ("device_id", "window_end", "sample_count", "percentile95")


@pytest.fixture
def messages(spark, tmp_path):
    return ManualFileTopic(spark, tmp_path, schemas.MESSAGES_SCHEMA)


@pytest.fixture
def readings(spark, tmp_path):
    return ManualFileTopic(spark, tmp_path, schemas.READINGS_SCHEMA)


@pytest.fixture
def outputs(spark, tmp_path):
    return JobOutputs.at(spark, f"{tmp_path}/out")


@pytest.fixture
def small_sweeps(monkeypatch):
    """Split batches into slices of 100 points and raise if a sweep receives more than 200."""

    def as_points_with_limit(digests):
        if len(digests["values"].combine_chunks().flatten()) > 200:
            raise ValueError("too many points in one sweep")
        return as_points(digests)

    monkeypatch.setattr(chunks, "_SLICE_ELEMENTS", 100)
    monkeypatch.setattr(sweep, "as_points", as_points_with_limit)


@pytest.fixture
def short_sweeps(monkeypatch):
    """Raise if a sweep receives more than 50,000 rows."""
    original_start = sweep.Sweep.start

    def start_with_limit(self, column):
        if len(self.samples) > 50_000:
            raise ValueError("too many rows in one sweep")
        return original_start(self, column)

    monkeypatch.setattr(sweep.Sweep, "start", start_with_limit)


def collect_first_device_windows(table, *columns):
    rows = collect_sorted_rows(
        table.read().filter("device_id = 'd-1'"), "window_end", *columns
    )
    return {
        (end - at(0)) // timedelta(minutes=1): tuple(values) for end, *values in rows
    }


def assert_outputs_complete(spark, outputs):
    expected = collect_sorted_rows(
        compute_served_percentiles(create_df(spark, READINGS, schemas.READINGS_SCHEMA)),
        *RESULT_COLUMNS,
    )
    assert (
        collect_sorted_rows(outputs.tables.by_device.read(), *RESULT_COLUMNS)
        == expected
    )
    by_device_df = outputs.tables.by_device.read()
    by_window_df = outputs.tables.by_window.read()
    assert collect_sorted_rows(
        by_window_df, *by_device_df.columns
    ) == collect_sorted_rows(by_device_df)
    assert collect_sorted_rows(
        net_writes(outputs.write_log.read()), *METRIC_COLUMNS
    ) == collect_sorted_rows(by_device_df, *METRIC_COLUMNS)
    dead_letters = collect_sorted_rows(
        outputs.dead_letters.read(), "letter_id", "payload"
    )
    assert [
        (letter_id, tuple(json.loads(raw_json).values()))
        for letter_id, raw_json in dead_letters
    ] == [
        (3, EVENTS[3]),
        (4, EVENTS[4]),
    ]
    assert collect_sorted_rows(outputs.quarantine.read(), "message_id", "reason") == [
        (99, "malformed")
    ]


def read_pane_state(spark, topic, batch_id):
    return spark.read.parquet(
        f"{topic.consumer.checkpoint}/state/batch={batch_id}/panes"
    )


def test_classifies_events_as_on_time_late_or_expired_per_window(spark):
    outcomes_df = classify_reading_outcomes(
        create_df(spark, READINGS[:7], schemas.READINGS_SCHEMA)
    )
    outcome_columns = (
        "on_time_windows",
        "revised_windows",
        "expired_windows",
        "too_late",
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(outcomes_df, "reading_id", *outcome_columns)
    ] == [
        (30, 0, 0, False),
        (30, 0, 0, False),
        (15, 5, 10, False),
        (0, 0, 30, True),
        (0, 0, 30, True),
        (0, 1, 29, False),
        (30, 0, 0, False),
    ]


def test_windows_are_published_when_due_and_revised_until_they_expire(
    spark, messages, outputs
):
    started_at = datetime.now(UTC)
    table = outputs.tables.by_device

    def run_batch(batch):
        messages.send(batch)
        messages.run(start_p95_job, outputs)
        return collect_first_device_windows(
            table, "sample_count", "percentile95", "last_updated"
        )

    assert run_batch(MESSAGES[:1]) == {}
    initial = run_batch(MESSAGES[1:2])
    assert {end: row[:2] for end, row in initial.items()} == dict.fromkeys(
        range(31, 56), (1, 10.0)
    )
    assert started_at < initial[31][2] < datetime.now(UTC)

    revised = run_batch(MESSAGES[2:7])
    assert [end for end in revised if revised[end] != initial[end]] == [
        51,
        52,
        53,
        54,
        55,
    ]
    assert revised[51][2] > initial[51][2]

    final = run_batch([*MESSAGES[7:], MALFORMED_MESSAGE])
    assert {end: final[end][:2] for end in (31, 51, 55, 56, 61, 70, 90)} == {
        31: (1, 10.0),
        51: (3, 99.0),
        55: (2, 99.0),
        56: (2, 99.0),
        61: (2, 99.0),
        70: (2, 99.0),
        90: (1, 20.0),
    }
    assert_outputs_complete(spark, outputs)
    assert collect_sorted_rows(
        read_pane_state(spark, messages, 3), "device_id", "values"
    ) == [("d-2", [0.0])]


def test_failure_between_sink_writes_causes_no_data_loss_or_duplicates(
    spark, messages, outputs, monkeypatch
):
    def failing_upsert(_):
        raise OSError("the table cannot be reached")

    messages.send(MESSAGES[:2])
    messages.run(start_p95_job, outputs)
    messages.send([*MESSAGES[2:], MALFORMED_MESSAGE])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="reached"
    ):
        patch.setattr(outputs.tables.by_window, "upsert", failing_upsert)
        messages.run(start_p95_job, outputs)
    messages.run(start_p95_job, outputs)
    assert_outputs_complete(spark, outputs)


def test_replaying_uncommitted_batch_is_idempotent(spark, messages, outputs):
    for batch in (MESSAGES[:2], MESSAGES[2:7]):
        messages.send(batch)
        messages.run(start_p95_job, outputs)
    for filename in ("1", ".1.crc"):
        Path(messages.consumer.checkpoint, "stream", "commits", filename).unlink()
    messages.send([*MESSAGES[7:], MALFORMED_MESSAGE])
    messages.run(start_p95_job, outputs)
    assert_outputs_complete(spark, outputs)


def test_checkpoint_rejects_changed_window_settings(messages, outputs):
    messages.send(MESSAGES[:1])
    messages.run(start_p95_job, outputs)
    messages.send(MESSAGES[1:2])
    with pytest.raises(StreamingQueryException, match="holds windows of"):
        messages.run(
            start_p95_job, outputs, JobSettings(Windows(size=timedelta(minutes=10)))
        )


def test_state_stays_bounded_for_hot_key(spark, readings, tmp_path):
    preview = window_views.preview_table(spark, f"{tmp_path}/preview")
    batch_size = 5 * CELLS
    for batch_id in range(2):
        reading_ids = range(batch_id * batch_size, (batch_id + 1) * batch_size)
        readings.send(
            [
                (n, 0, at(batch_id), "hot", epoch_ms(at(0)), float(n))
                for n in reading_ids
            ]
        )
        readings.run(window_views.start_preview, preview)
        assert read_pane_state(spark, readings, batch_id).count() == 1
    estimates = collect_sorted_rows(preview.read(), "sample_count", "percentile95")
    assert (
        estimates
        == [(2 * batch_size, pytest.approx(0.95 * 2 * batch_size, rel=0.005))] * 30
    )


def test_large_batch_stores_one_digest_per_pane(
    spark, messages, outputs, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    monkeypatch.setattr(panes, "_BUFFERED_POINTS", 100)
    messages.send(
        [
            (n, 0, at(n), event[0], payload(*event))
            for n, event in enumerate(BUSY_EVENTS)
        ]
    )
    messages.run(start_p95_job, outputs)
    assert collect_sorted_rows(
        read_pane_state(spark, messages, 0), "device_id", "values", "weights"
    ) == [(device, list(range(1, 41)), [1] * 40) for device in BUSY_DEVICES]


def test_pane_state_is_incremental_and_retained_until_expiry(spark, readings, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", window_views.WINDOW_RESULTS_SCHEMA)
    large_batch = [
        (n, 0, at(0), f"d-{n % 5}", epoch_ms(at(n % 4)), 1.0) for n in range(1000)
    ]
    for batch in (large_batch, [(1000, 0, at(1), "d-0", epoch_ms(at(3)), 2.0)]):
        readings.send(batch)
        readings.run(window_views.start_final_windows, log)
    assert [
        read_pane_state(spark, readings, batch_id).count() for batch_id in (0, 1)
    ] == [20, 1]
    assert list_obsolete_state(spark, readings.consumer.checkpoint) == []

    readings.send([(1001, 0, at(2), "d-0", epoch_ms(at(43)), 3.0)])
    readings.run(window_views.start_final_windows, log)
    assert ("d-0", at(30), 201) in collect_sorted_rows(log.read(), *RESULT_COLUMNS[:3])
    assert len(list_obsolete_state(spark, readings.consumer.checkpoint)) == 2


def test_state_is_compacted_when_event_clock_stalls(
    spark, readings, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_windows, "MAX_BATCHES_KEPT", 2)
    preview = window_views.preview_table(spark, f"{tmp_path}/preview")
    for i in range(4):
        readings.send([(i, 0, at(i), "d-1", epoch_ms(at(0)), float(i))])
        readings.run(window_views.start_preview, preview)
    assert collect_sorted_rows(read_pane_state(spark, readings, 2), "values") == [
        ([0.0, 1.0, 2.0],)
    ]
    assert collect_sorted_rows(preview.read(), "sample_count") == [(4,)] * 30


def test_firings_exclude_readings_that_arrive_afterwards(
    spark, readings, tmp_path, configure
):
    configure(GROUP_LIMIT_SETTING, 300)
    log = BatchLog(spark, f"{tmp_path}/log", window_views.FIRINGS_SCHEMA)
    # Usage increases with each reading, so the maximum identifies the latest one included.
    late_rows = [
        (n, 0, at(n), "d-1", epoch_ms(at(0)), float(n)) for n in range(1, 5001)
    ]
    readings.send([(0, 0, at(0), "d-2", epoch_ms(at(39)), 0.0), *late_rows])
    readings.run(window_views.start_changelog, log, JobSettings(fraction=1.0))
    assert [row[2:] for row in collect_sorted_rows(log.read())] == [
        (n, n, n) for n in range(1, 5001)
    ]


def test_hot_key_fires_per_late_reading_within_one_percent_error(
    spark, readings, tmp_path, configure
):
    configure(GROUP_LIMIT_SETTING, 500)
    log = BatchLog(spark, f"{tmp_path}/log", window_views.FIRINGS_SCHEMA)
    on_time_count = 1500
    # Usage increases by one with each reading, so each value equals its rank.
    hot_key_rows = [
        (n, 0, at(n), "d-1", epoch_ms(at(0)), float(n)) for n in range(1, 6001)
    ]
    last_window_trigger = (0, 0, at(on_time_count + 0.5), "d-2", epoch_ms(at(39)), 0.0)
    for batch in ([*hot_key_rows[:4000], last_window_trigger], hot_key_rows[4000:]):
        readings.send(batch)
        readings.run(window_views.start_changelog, log)
    last_window_firings = [
        row[2:] for row in collect_sorted_rows(log.read()) if row[:2] == ("d-1", at(30))
    ]
    assert last_window_firings == [
        (
            count - on_time_count + 1,
            count,
            pytest.approx(0.95 * count, abs=0.01 * count),
        )
        for count in range(on_time_count, 6001)
    ]


def test_busy_device_firings_are_computed_in_bounded_slices(
    spark, readings, tmp_path, small_sweeps
):
    log = BatchLog(spark, f"{tmp_path}/log", window_views.FIRINGS_SCHEMA)
    late_events = [(device, epoch_ms(at(0)), 41.0) for device in BUSY_DEVICES]
    events = [*BUSY_EVENTS, ("other", epoch_ms(at(39)), 0.0), *late_events]
    readings.send([(n, 0, at(n), *event) for n, event in enumerate(events)])
    readings.run(window_views.start_changelog, log)
    assert [row for row in collect_sorted_rows(log.read()) if row[1] == at(30)] == [
        (device, at(30), *firing)
        for device in BUSY_DEVICES
        for firing in [(1, 40, 38.0), (2, 41, 39.0)]
    ]


def test_late_burst_is_processed_in_chunks_with_exact_results(
    spark, readings, tmp_path, short_sweeps
):
    log = BatchLog(spark, f"{tmp_path}/log", window_views.FIRINGS_SCHEMA)
    counts = range(1, 90_001)
    # Usage increases by one with each reading, so each value equals its rank.
    late_rows = [
        (n, 0, at(1), "d-1", epoch_ms(at(0)), float(n)) for n in reversed(counts)
    ]
    readings.send([(0, 0, at(0), "d-2", epoch_ms(at(39)), 0.0), *late_rows])
    readings.run(window_views.start_changelog, log)
    actual = collect_sorted_rows(log.read(), "revision", "sample_count", "percentile95")
    assert actual == [(n, n, (95 * n + 99) // 100) for n in counts]


def test_firings_are_independent_of_chunk_boundaries(
    spark, any_group_size, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    monkeypatch.setattr(firings, "_ROWS_PER_TURN", 2)
    randrange, digests, late_events, expected = Random(4).randrange, [], [], []
    for i, device in enumerate("aab" * 15):
        first_settled, first_on_time, end_exclusive = sorted(
            randrange(116, 125) for _ in range(3)
        )
        digests.append(
            (
                device,
                first_settled,
                first_on_time,
                end_exclusive - 1,
                [float(randrange(50))],
                [1],
            )
        )
        late_events.append(
            (device, randrange(118, 122), at(randrange(5)), i, float(randrange(50)))
        )
    for key in [(device, window) for device in "ab" for window in range(116, 125)]:
        window_digests = [
            row for row in digests if row[0] == key[0] and row[1] <= key[1] <= row[3]
        ]
        if on_time_values := [row[4][0] for row in window_digests if row[2] <= key[1]]:
            expected.append(
                (*key, 1, len(on_time_values), percentile(on_time_values, 0.5), False)
            )
        values = [row[4][0] for row in window_digests]
        for *_, value in sorted(row for row in late_events if row[:2] == key):
            values.append(value)
            revision = len(values) - max(len(on_time_values), 1) + 1
            expected.append(
                (*key, revision, len(values), percentile(values, 0.5), True)
            )
    digests_schema = (
        "device_id string, first_settled bigint, first_on_time bigint, last_window bigint, "
        "values array<double>, weights array<bigint>"
    )
    late_schema = (
        "device_id string, window bigint, time timestamp, number bigint, value double"
    )
    digests, late_events = create_df(spark, digests, digests_schema), create_df(
        spark, late_events, late_schema
    )
    result_df = firings.firings(
        digests, late_events, ("time", "number"), JobSettings(fraction=0.5)
    )
    assert collect_sorted_rows(result_df) == expected


def test_streaming_matches_batch_with_custom_settings(
    spark, odd_dir, tmp_path, configure
):
    configure(DELIVERIES_SETTING, 4)
    settings = JobSettings(
        Windows(timedelta(minutes=7), timedelta(minutes=2)),
        Lateness(timedelta(seconds=90), timedelta(minutes=11)),
        fraction=0.5,
    )
    dataset = Dataset(spark, odd_dir)
    log = BatchLog(spark, f"{tmp_path}/log", window_views.FIRINGS_SCHEMA)
    replay(
        dataset.readings(),
        "received_at",
        lambda consumer: window_views.start_changelog(consumer, log, settings),
    )
    last_firings = {
        row[:2]: row for row in collect_sorted_rows(log.read(), *RESULT_COLUMNS)
    }
    batch_df = compute_served_percentiles(dataset.valid_readings(), settings)
    assert list(last_firings.values()) == collect_sorted_rows(batch_df, *RESULT_COLUMNS)


@pytest.mark.parametrize("cuts", [(0, 8), (0, 2, 7, 8)])
def test_fleet_stream_counts_reading_in_all_unexpired_windows(
    spark, readings, tmp_path, cuts
):
    log = BatchLog(spark, f"{tmp_path}/log", window_views.FLEET_RESULTS_SCHEMA)
    for start, stop in pairwise(cuts):
        readings.send(READINGS[start:stop])
        readings.run(window_views.start_final_windows, log, JobSettings(), True)
    windows = {
        end: values
        for end, *values in collect_sorted_rows(log.read(), *RESULT_COLUMNS[1:])
    }
    assert windows[at(61)] == windows[at(70)] == [3, 99.0]
    assert windows[at(71)] == [2, 33.0]


def test_correction_is_idempotent_for_redelivered_dead_letters(
    spark, messages, outputs, tmp_path
):
    outputs = replace(outputs, archive=archive_table(spark, f"{tmp_path}/archive"))
    messages.send(MESSAGES)
    messages.run(start_p95_job, outputs)
    outputs.correct()
    tables = (outputs.tables.by_device, outputs.tables.by_window)
    corrected_rows = [collect_sorted_rows(table.read()) for table in tables]
    expected = (4, percentile([10.0, 77.0, 78.0, 55.0], 0.95))
    assert [
        collect_first_device_windows(table, *RESULT_COLUMNS[2:])[31] for table in tables
    ] == [expected] * 2

    outputs.dead_letters.append(outputs.dead_letters.read(), "redelivery")
    assert set(collect_sorted_rows(outputs.correct(), "change_type")) == {("keep",)}
    assert [collect_sorted_rows(table.read()) for table in tables] == corrected_rows


def test_busy_devices_are_served_and_corrected_in_bounded_slices(
    spark, messages, outputs, tmp_path, small_sweeps
):
    outputs = replace(outputs, archive=archive_table(spark, f"{tmp_path}/archive"))
    too_late_events = [(device, epoch_ms(at(0)), 41.0) for device in BUSY_DEVICES]
    events = [*BUSY_EVENTS, ("other", epoch_ms(at(200)), 0.0), *too_late_events]
    messages.send(
        [(n, 0, at(n), event[0], payload(*event)) for n, event in enumerate(events)]
    )
    messages.run(start_p95_job, outputs)
    keys = [(device, at(end)) for device in BUSY_DEVICES for end in range(1, 31)]
    assert collect_sorted_rows(outputs.tables.by_device.read(), *RESULT_COLUMNS) == [
        (*key, 40, 38.0) for key in keys
    ]
    outputs.correct()
    assert collect_sorted_rows(outputs.tables.by_device.read(), *RESULT_COLUMNS) == [
        (*key, 41, 39.0) for key in keys
    ]


def test_correction_does_not_materialize_one_row_per_reading(
    spark, messages, outputs, tmp_path, short_sweeps
):
    outputs = replace(outputs, archive=archive_table(spark, f"{tmp_path}/archive"))
    events = [("d-1", epoch_ms(at(0)), float(usage)) for usage in range(1, 60_001)]
    events.insert(-1, ("other", epoch_ms(at(200)), 0.0))
    messages.send(
        [(n, 0, at(n), event[0], payload(*event)) for n, event in enumerate(events)]
    )
    messages.run(start_p95_job, outputs)
    outputs.correct()
    assert collect_sorted_rows(outputs.tables.by_device.read(), *RESULT_COLUMNS) == [
        ("d-1", at(end), 60_000, 57_000.0) for end in range(1, 31)
    ]
