"""Compact, mergeable CPU usage summaries that stay queryable after the raw readings are deleted."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import sketches
from fleetgauge.functions.times import HOUR_MS, period_start, utc_date
from fleetgauge.operators.centroids import build_digests, merge_digests
from fleetgauge.operators.decoding import decode_valid_events
from fleetgauge.schemas import EVENT_COLUMNS
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.tables import Folders, KeyedTable
from fleetgauge.sources.workspace import generate_unique_path, staged, write_table

_HOUR_KEY = ["device_id", "hour_start"]
_SUMMARY_TYPE = "struct<min_usage: double, max_usage: double, sketch: binary>"
_USAGE_FIELD_RENAMES = {"min_value": "min_usage", "max_value": "max_usage"}


def build_hourly_summaries(events: DataFrame, output_col: str = "summary") -> DataFrame:
    """Aggregate usage into a struct of min, max and quantile sketch per device and UTC hour."""
    summary = F.struct(
        F.min("cpu_usage").alias("min_usage"),
        F.max("cpu_usage").alias("max_usage"),
        sketches.build_sketch("cpu_usage").alias("sketch"),
    )
    return _with_hour_start(events).groupBy(*_HOUR_KEY).agg(summary.alias(output_col))


def roll_up_summaries(summaries: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Merge hourly summaries per day and overall, for each device and for the whole fleet."""
    merged = sketches.merge_sketches("sketch").alias("sketch")
    daily = (
        summaries.select("*", "summary.sketch")
        .groupBy("device_id", utc_date(F.unix_millis("hour_start")).alias("day"))
        .agg(merged)
    )
    rollups = daily.cube("device_id", "day").agg(merged)
    return rollups.select(
        F.when(F.col("device_id").isNull(), "fleet").otherwise("device").alias("scope"),
        F.coalesce("device_id", F.lit("")).alias("device_id"),
        F.coalesce(F.col("day").cast("string"), F.lit("all")).alias("period"),
        sketches.sketch_count("sketch").alias("sample_count"),
        sketches.sketch_quantile("sketch", quantile).alias("percentile95"),
    )


class DigestStore:
    """A table of hourly summaries that merges each late event exactly once.

    Sketches cannot detect duplicates, so each hour's ``archived`` summary is left unchanged, a
    ledger stores the distinct late events, and the ``corrected`` summary is always recomputed from
    the two. Corrections are idempotent, so they are safe to rerun in full or after a failure.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        root = root or generate_unique_path(spark, "digests")
        partition_spec = Folders.by_date("event_date", "hour_start")
        hour_key_schema = "device_id string, hour_start timestamp"
        self._summaries = KeyedTable(
            spark,
            f"{root}/summaries",
            f"{hour_key_schema}, archived {_SUMMARY_TYPE}, corrected {_SUMMARY_TYPE}",
            tuple(_HOUR_KEY),
            partition_spec,
        )
        self._ledger = KeyedTable(
            spark,
            f"{root}/ledger",
            f"{hour_key_schema}, event_ms bigint, cpu_usage double",
            (*_HOUR_KEY, "event_ms", "cpu_usage"),
            partition_spec,
        )

    def build(self, events: DataFrame) -> None:
        """Rebuild the summaries from archived events and reapply any late events in the ledger."""
        self._summaries.replace(build_hourly_summaries(events, "archived"))
        if self._ledger.exists():
            self.add_late(self._ledger.read())

    def add_late(self, events: DataFrame) -> None:
        """Upsert late events and recompute the affected summaries without reading the archive."""
        with staged(
            _with_hour_start(events.select(*EVENT_COLUMNS).distinct())
        ) as late_events:
            self._ledger.upsert(late_events)
            affected_hours = late_events.select(*_HOUR_KEY).distinct()
            late_summaries = build_hourly_summaries(
                self._ledger.read_near(late_events), "late"
            )
            joined = late_summaries.join(affected_hours, _HOUR_KEY, "left_semi").join(
                self._summaries.read_near(late_events), _HOUR_KEY, "left"
            )
            merged = sketches.merge_sketch_pair(
                F.col("archived.sketch"), F.col("late.sketch")
            )
            corrected = F.struct(
                F.least("archived.min_usage", "late.min_usage").alias("min_usage"),
                F.greatest("archived.max_usage", "late.max_usage").alias("max_usage"),
                F.coalesce(merged, F.col("late.sketch")).alias("sketch"),
            )
            self._summaries.upsert(
                joined.select(*_HOUR_KEY, corrected.alias("corrected"))
            )

    def summaries(self) -> DataFrame:
        """Return the current ``summary`` for each device and hour."""
        current = F.coalesce("corrected", "archived")
        return self._summaries.read().select(*_HOUR_KEY, current.alias("summary"))

    def percentiles(self, quantiles: Mapping[str, float]) -> DataFrame:
        """Return the count, min, max and requested percentiles for each device and hour."""
        return self.summaries().select(
            *_HOUR_KEY,
            sketches.sketch_count("summary.sketch").alias("sample_count"),
            "summary.min_usage",
            "summary.max_usage",
            *[
                sketches.sketch_quantile("summary.sketch", q).alias(n)
                for n, q in quantiles.items()
            ],
        )

    def corrections(self, quantile: float = 0.95) -> DataFrame:
        """Return the base count, added count and updated percentile of each corrected hour."""
        base_count = F.coalesce(sketches.sketch_count("archived.sketch"), F.lit(0))
        corrected = self._summaries.read().filter(F.col("corrected").isNotNull())
        return corrected.select(
            *_HOUR_KEY,
            base_count.alias("base_count"),
            (sketches.sketch_count("corrected.sketch") - base_count).alias(
                "added_count"
            ),
            sketches.sketch_quantile("corrected.sketch", quantile).alias(
                "percentile95"
            ),
        )


def hourly_digest_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a :class:`DigestStore` from the archive and return its hourly median and p95."""
    store = DigestStore(spark, output)
    store.build(Dataset(spark, data_dir).valid_readings())
    return store.percentiles({"p50": 0.5, "percentile95": 0.95})


def digest_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and all-time p95 per device and fleet-wide, using only hourly summaries."""
    return roll_up_summaries(
        build_hourly_summaries(Dataset(spark, data_dir).valid_readings())
    )


def digest_merge_late(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the dead letters into a :class:`DigestStore` and return the hours that changed."""
    dataset = Dataset(spark, data_dir)
    store = DigestStore(spark, output)
    store.build(dataset.valid_readings())
    store.add_late(decode_valid_events(dataset.dead_letters()))
    return store.corrections()


def device_digest_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's usage distribution as weighted centroids, for tools outside Spark."""
    readings = Dataset(spark, data_dir).valid_readings()
    digests = build_digests(readings, ["device_id"], "cpu_usage", "reading_id")
    return digests.withColumnsRenamed(_USAGE_FIELD_RENAMES)


def fleet_daily_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge per-device digests into the fleet's usage distribution for each UTC day."""
    readings = Dataset(spark, data_dir).valid_readings()
    with_date = readings.withColumn("event_date", utc_date(F.col("event_ms")))
    digests = build_digests(
        with_date, ["event_date", "device_id"], "cpu_usage", "reading_id"
    )
    merged = merge_digests(write_table(digests), ["event_date"], "device_id")
    return merged.withColumnsRenamed(_USAGE_FIELD_RENAMES)


def _with_hour_start(events: DataFrame) -> DataFrame:
    return events.withColumn("hour_start", period_start(F.col("event_ms"), HOUR_MS))
