"""Forecast each device's p95 for the next hour from its hourly history."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import clamp, floor_div, nearest_rank
from fleetgauge.functions.times import HOUR_MS, MINUTE_MS, period_number
from fleetgauge.operators.selection import order_statistics
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.workspace import write_table

TRAIN_BEFORE = datetime(2025, 3, 9, 12, tzinfo=UTC)

FEATURES = (
    "last_p95",
    "last_median",
    "last_closing",
    "usual_p95",
    "usual_median",
    "yesterday_p95",
    "yesterday_median",
    "yesterday_rise",
    "trend",
)

_CLOSING_MS = 10 * MINUTE_MS
_RIDGE_PENALTY = 0.01


def compute_hourly_stats(readings: DataFrame) -> DataFrame:
    """Compute the p95, median and last-10-minute mean per device and epoch ``hour``."""
    is_end_of_hour = F.pmod("event_ms", F.lit(HOUR_MS)) >= HOUR_MS - _CLOSING_MS
    return order_statistics(
        readings.withColumn("hour", floor_div(F.col("event_ms"), HOUR_MS)),
        ["device_id", "hour"],
        "cpu_usage",
        {"actual_p95": nearest_rank(0.95), "median": nearest_rank(0.5)},
        F.avg(F.when(is_end_of_hour, _clamp_percent("cpu_usage"))).alias("closing"),
    )


def build_features(hourly_stats: DataFrame) -> DataFrame:
    """Build an example for each :func:`compute_hourly_stats` row whose previous hour has data.

    Features use earlier hours only. Their inputs are clamped to [0, 100], so that a single
    out-of-range reading cannot distort a forecast.
    """
    p95 = _clamp_percent("actual_p95")
    median = _clamp_percent("median")
    by_device = Window.partitionBy("device_id").orderBy("hour")
    history_window = by_device.rangeBetween(Window.unboundedPreceding, -1)

    def lag(hours: int, value: Column) -> Column:
        return F.max(value).over(by_device.rangeBetween(-hours, -hours))

    return hourly_stats.select(
        "device_id",
        F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"),
        "actual_p95",
        lag(1, F.col("actual_p95")).alias("previous_p95"),
        p95.alias("label"),
        lag(1, p95).alias("last_p95"),
        lag(1, median).alias("last_median"),
        lag(1, F.coalesce("closing", median)).alias("last_closing"),
        F.avg(p95).over(history_window).alias("usual_p95"),
        F.avg(median).over(history_window).alias("usual_median"),
        F.coalesce(lag(24, p95), lag(1, p95)).alias("yesterday_p95"),
        F.coalesce(lag(24, median), lag(1, median)).alias("yesterday_median"),
        F.coalesce(lag(24, median) - lag(25, median), F.lit(0.0)).alias(
            "yesterday_rise"
        ),
        F.coalesce(lag(1, median) - lag(2, median), F.lit(0.0)).alias("trend"),
    ).filter(F.col("previous_p95").isNotNull())


def train_model(examples: DataFrame) -> PipelineModel:
    """Fit one ridge regression for the whole fleet, in a single pass over the examples."""
    regression = LinearRegression(
        predictionCol="predicted_p95", regParam=_RIDGE_PENALTY, solver="normal"
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(examples)


def predict(examples: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Add ``predicted_p95`` to examples, falling back to ``last_p95`` without training data."""
    if learn_from.isEmpty():
        return examples.withColumn("predicted_p95", F.col("last_p95"))
    scored = train_model(learn_from).transform(examples)
    return scored.withColumn("predicted_p95", _clamp_percent("predicted_p95"))


def backtest(readings: DataFrame, train_before: datetime = TRAIN_BEFORE) -> DataFrame:
    """Train on the hours ending by ``train_before`` and predict those starting at or after it."""
    examples = write_table(build_features(compute_hourly_stats(readings)))
    start_ms = F.unix_millis("hour_start")
    split_ms = F.unix_millis(F.lit(train_before))
    train_examples = examples.filter(start_ms + HOUR_MS <= split_ms)
    scored = predict(examples.filter(start_ms >= split_ms), learn_from=train_examples)
    return scored.select(
        "device_id", "hour_start", "actual_p95", "previous_p95", "predicted_p95"
    )


def predict_next_hour(readings: DataFrame, now: datetime | None = None) -> DataFrame:
    """Predict the hour starting at ``now`` for every device that reported in the previous hour.

    ``now`` defaults to the end of the latest arrival minute. Hourly buckets are aligned to it, so
    none is partial. Event time is capped at arrival time, and a device whose clock is behind is
    forecast from its own latest hour.
    """
    received_ms = F.unix_millis("received_at")
    last_minute = period_number(F.max("received_at"), MINUTE_MS)
    if now:
        now_ms = F.unix_millis(F.lit(now))
    else:
        now_ms = F.lit(readings.agg((last_minute + 1) * MINUTE_MS).first()[0]).cast(
            "long"
        )
    history = readings.filter(received_ms < now_ms)
    active_devices = (
        history.filter(received_ms >= now_ms - HOUR_MS).select("device_id").distinct()
    )
    aligned = history.withColumn("event_ms", F.least("event_ms", received_ms) - now_ms)

    hourly = write_table(compute_hourly_stats(aligned))
    next_hour = hourly.groupBy("device_id").agg((F.max("hour") + 1).alias("hour"))
    next_hour = next_hour.join(active_devices, "device_id", "left_semi")
    examples = write_table(
        build_features(hourly.unionByName(next_hour, allowMissingColumns=True))
    )
    has_label = F.col("actual_p95").isNotNull()
    scored = predict(examples.filter(~has_label), learn_from=examples.filter(has_label))
    hour_start = F.timestamp_millis(now_ms).alias("hour_start")
    return scored.select("device_id", hour_start, "previous_p95", "predicted_p95")


def forecast_hourly_p95(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return hour-ahead forecasts and actual values for the archive's holdout period."""
    return backtest(Dataset(spark, data_dir).valid_readings(), train_before)


def next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active device's p95 for the hour after the archive ends."""
    return predict_next_hour(Dataset(spark, data_dir).valid_readings())


def _clamp_percent(column: str) -> Column:
    return clamp(F.col(column), F.lit(0.0), F.lit(100.0))
