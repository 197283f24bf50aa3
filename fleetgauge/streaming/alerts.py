"""Generate overload alerts from the metric write stream, with hysteresis to prevent flapping."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.rows import last_non_null, encode_sort_key
from fleetgauge.operators.scans import last_before, max_before, with_running_aggregates
from fleetgauge.plans.load.overload import OVERLOAD_THRESHOLD
from fleetgauge.schemas import METRIC_KEY, WRITE_ORDER
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.tables import BatchLog
from fleetgauge.sources.workspace import generate_unique_path, run_concurrently, staged
from fleetgauge.streaming.consumer import MicroBatch, Consumer
from fleetgauge.streaming.replay import replay

ALERT_CLEAR_THRESHOLD = 80.0

TRANSITIONS_SCHEMA = (
    "write_id bigint, written_at timestamp, device_id string, window_end timestamp, "
    "percentile95 double, transition string"
)
_DEVICE_STATE_SCHEMA = "device_id string, window_end timestamp, on_alert boolean"


def start_overload_alerts(
    consumer: Consumer,
    alerts: BatchLog,
    raise_from: float = OVERLOAD_THRESHOLD,
    calm_below: float = ALERT_CLEAR_THRESHOLD,
) -> StreamingQuery:
    """Append a row whenever a device's alert is raised or cleared.

    Only writes to a device's latest window apply, and values between the two thresholds leave the
    alert state unchanged. The state therefore comes from the last such write outside that range,
    so it can be computed as a running aggregate.
    """
    p95 = F.col("percentile95")
    on_alert = F.col("on_alert")
    target_state = F.when(p95 >= raise_from, True).when(p95 < calm_below, False)
    is_latest_window = F.col("window_end") >= F.coalesce("newest_before", "window_end")
    state_update = F.when(is_latest_window, on_alert)
    aggregate_passes = (
        {"newest_before": max_before(F.col("window_end"))},
        {"was_on_alert": last_before(state_update)},
    )

    def apply_thresholds(writes: DataFrame) -> DataFrame:
        valid_writes = writes.filter(is_finite(p95))
        return valid_writes.select(
            *WRITE_ORDER, *METRIC_KEY, p95, target_state.alias("on_alert")
        )

    def process_batch(writes: DataFrame, batch: MicroBatch) -> None:
        # A device's previous state has a null write time, so it sorts before the device's writes.
        history = writes.distinct().unionByName(
            batch.rows("devices", _DEVICE_STATE_SCHEMA), allowMissingColumns=True
        )
        with staged(
            with_running_aggregates(
                history, ["device_id"], WRITE_ORDER, *aggregate_passes
            )
        ) as enriched:
            is_transition = state_update != F.coalesce("was_on_alert", F.lit(False))
            transitions = enriched.filter(
                F.col("write_id").isNotNull() & is_transition
            ).withColumn("transition", F.when(on_alert, "raised").otherwise("cleared"))
            device_state = enriched.groupBy("device_id").agg(
                F.max("window_end").alias("window_end"),
                last_non_null(state_update, encode_sort_key(*WRITE_ORDER)).alias(
                    "on_alert"
                ),
            )
            run_concurrently(
                batch.spark,
                lambda: alerts.append(transitions, batch.label),
                lambda: batch.keep_rows("devices", _DEVICE_STATE_SCHEMA, device_state),
            )

    return consumer.run(process_batch, apply_thresholds)


def stream_overload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the write log and return every alert that it raises or clears."""
    alerts = BatchLog(spark, generate_unique_path(spark, "alerts"), TRANSITIONS_SCHEMA)
    job = partial(start_overload_alerts, alerts=alerts)
    replay(Dataset(spark, data_dir).writes(), "written_at", job)
    return alerts.read()
