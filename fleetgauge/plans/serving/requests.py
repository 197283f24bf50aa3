"""Batch responses and error rate monitoring for the read service's request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_div
from fleetgauge.functions.times import MINUTE_MS, truncate_to_period
from fleetgauge.operators.ranking import EARLY_CUT_LIMIT, top_n_per_group
from fleetgauge.operators.series import end_minute
from fleetgauge.operators.skew import broadcast_if_small, salted_join
from fleetgauge.plans.serving.lookups import get_latest_per_device
from fleetgauge.settings import Lateness
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.workspace import write_table

# Patterns for the read service's two routes; each captures a single path parameter.
DEVICE_ROUTE = r"\A/metrics/devices/([^/]+)\z"
TOP_ROUTE = r"\A/metrics/top/([0-9]+)\z"

ALERT_PERIOD_MS = 5 * MINUTE_MS
ALERT_THRESHOLD_PERCENT = 5

_MAX_PAGE_SIZE = 1024


def parse_device_id() -> Column:
    """Parse ``device_id`` from the request path; null if it is not a device lookup."""
    return _extract_route_parameter(DEVICE_ROUTE).alias("device_id")


def parse_top_n() -> Column:
    """Parse ``n`` from the request path; null if it is not a valid top-N request."""
    return _extract_route_parameter(TOP_ROUTE).try_cast("int").alias("n")


def build_device_responses(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build a response for each device lookup: 200 with the device's latest window, or 404."""
    device_requests = requests.select("request_id", parse_device_id())
    device_requests = write_table(device_requests.dropna().distinct())
    responses = salted_join(
        device_requests,
        get_latest_per_device(metrics),
        ["device_id"],
        "left",
        "request_id",
    )
    status = F.when(F.col("window_end").isNull(), 404).otherwise(200)
    return responses.select(
        "request_id", "device_id", status.alias("status"), "window_end", "percentile95"
    )


def build_top_n_responses(
    requests: DataFrame, metrics: DataFrame, lateness: Lateness = Lateness()
) -> DataFrame:
    """Build a response for each top-N request from the latest window due at request time."""
    due_minute = floor_div(
        F.unix_millis("requested_at") - lateness.due_after_ms, MINUTE_MS
    )
    top_requests = requests.select(
        "request_id", parse_top_n(), due_minute.alias("minute")
    )
    top_requests = write_table(top_requests.filter(F.col("n") > 0).distinct())
    top_requests = top_requests.join(
        broadcast_if_small(_get_latest_windows_as_of(top_requests, metrics)), "minute"
    )
    return join_requests_to_top_n(top_requests, metrics, ["window_end"]).select(
        "request_id", "top_rank", "window_end", "device_id", "percentile95"
    )


def get_requested_top_lists(
    requests: DataFrame, metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the top rows for each requested ``keys`` group, up to its largest requested ``n``.

    A group is ranked in full only if that ``n`` is too large for Spark's window group limit pushdown.
    """
    depth = F.col("depth")
    group_depths = broadcast_if_small(
        requests.groupBy(*keys).agg(F.max("n").alias("depth"))
    )
    max_pushdown_depth, max_depth = (
        n or 0
        for n in group_depths.agg(
            F.max(F.when(depth <= EARLY_CUT_LIMIT, depth)), F.max(depth)
        ).first()
    )
    candidates = metrics.join(group_depths, list(keys))
    top_lists = top_n_per_group(
        candidates.filter(depth <= max_pushdown_depth), keys, max_pushdown_depth
    )
    if max_depth > max_pushdown_depth:
        top_lists = top_lists.unionByName(
            top_n_per_group(
                candidates.filter(depth > max_pushdown_depth), keys, max_depth
            )
        )
    return top_lists.filter(F.col("top_rank") <= depth).drop("depth")


def join_requests_to_top_n(
    requests: DataFrame, metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each ``request_id`` to the top ``n`` rows of the group matching its ``keys``."""
    top_lists = write_table(get_requested_top_lists(requests, metrics, keys))
    list_lengths = broadcast_if_small(
        top_lists.groupBy(*keys).agg(F.count("*").alias("length"))
    )
    # Joining by page limits fan-out: a request matches at most twice as many rows as it returns.
    page = F.explode(F.sequence(F.lit(1), _page_for_rank(F.least("n", "length"))))
    request_pages = requests.join(list_lengths, list(keys)).withColumn("page", page)
    top_lists = top_lists.withColumn("page", _page_for_rank(F.col("top_rank")))
    joined = salted_join(
        request_pages, top_lists, [*keys, "page"], "inner", "request_id"
    )
    return joined.filter(F.col("top_rank") <= F.col("n")).drop("length", "page")


def compute_error_rates(requests: DataFrame) -> DataFrame:
    """Compute the error rate per route and period, flagging rates above the alert threshold."""
    path = F.col("request_path")
    request_count = F.col("request_count")
    failure_count = F.col("failure_count")
    route = F.when(path.rlike(DEVICE_ROUTE), "device").when(
        path.rlike(TOP_ROUTE), "top"
    )
    return (
        requests.select(
            "request_id",
            truncate_to_period("requested_at", ALERT_PERIOD_MS).alias("period_start"),
            route.otherwise("other").alias("route"),
            F.col("failure").isNotNull().alias("has_failed"),
        )
        .distinct()
        .groupBy("period_start", "route")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("has_failed").alias("failure_count"),
        )
        .withColumns(
            {
                "error_rate": failure_count / request_count,
                "alert": failure_count * 100 > request_count * ALERT_THRESHOLD_PERCENT,
            }
        )
    )


def serve_device_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged device lookups from the current state of the by-device table."""
    dataset = Dataset(spark, data_dir)
    return build_device_responses(dataset.requests(), dataset.by_device())


def serve_top_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged top-N requests from the by-window table, each as of its request time."""
    dataset = Dataset(spark, data_dir)
    return build_top_n_responses(dataset.requests(), dataset.by_window())


def api_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the read service's error rate per route and five-minute period."""
    return compute_error_rates(Dataset(spark, data_dir).requests())


def _extract_route_parameter(route_pattern: str) -> Column:
    """Extract the route's path parameter; null if the path does not match."""
    return F.nullif(F.regexp_extract("request_path", route_pattern, 1), F.lit(""))


def _get_latest_windows_as_of(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the latest stored ``window_end`` at or before each requested ``minute``."""
    stored_windows = metrics.select(
        end_minute().alias("minute"), "window_end"
    ).distinct()
    # An unpartitioned window is safe: each input has one row per minute regardless of traffic.
    return (
        stored_windows.unionByName(
            requests.select("minute").distinct(), allowMissingColumns=True
        )
        .withColumn("in_force", F.max("window_end").over(Window.orderBy("minute")))
        .filter("window_end IS NULL AND in_force IS NOT NULL")
        .selectExpr("minute", "in_force AS window_end")
    )


def _page_for_rank(rank: Column) -> Column:
    """Return the page number for a rank. Page sizes double up to ``_MAX_PAGE_SIZE``."""
    return F.length(F.bin(F.least(rank, F.lit(_MAX_PAGE_SIZE - 1)))) + floor_div(
        rank, _MAX_PAGE_SIZE
    )
