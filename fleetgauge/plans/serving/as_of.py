"""Point-in-time responses to requests against tables with ongoing writes.

The tables hold the state before the given writes. Writes up to and including a request's
``requested_at`` are visible to it, without materializing a table snapshot for each request time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.ranking import newest_window_end
from fleetgauge.operators.scans import (
    last_before,
    max_before,
    with_row_number,
    with_running_aggregates,
    sum_before,
)
from fleetgauge.plans.serving.lookups import look_up_devices
from fleetgauge.plans.serving.requests import (
    parse_device_id,
    parse_top_n,
    join_requests_to_top_n,
)
from fleetgauge.schemas import (
    METRIC_COLUMNS,
    METRIC_VALUE_COLUMNS,
    METRIC_KEY,
    METRICS_SCHEMA,
    WRITE_ORDER,
)
from fleetgauge.sources.tables import Table, conform_to_schema
from fleetgauge.sources.workspace import write_table

RESPONSES_SCHEMA = f"request_id bigint, answer_rank int, {METRICS_SCHEMA}"

# Nulls sort first, so stored rows (null written_at) precede everything else and writes
# (null request_id) precede requests with the same timestamp.
_TIMELINE_ORDER = ("written_at", "request_id", "write_id")


def get_device_responses_as_of(
    requests: DataFrame, writes: DataFrame, by_device: Table
) -> DataFrame:
    """Return the device's latest row as of each lookup with rank 1, or rank 0 and nulls if none."""
    device_requests = _select_route_requests(requests, parse_device_id())
    devices = device_requests.select("device_id").distinct()
    stored = look_up_devices(by_device, devices)
    versions = _build_row_versions(
        stored, writes.join(devices, "device_id", "left_semi")
    )

    version_struct = F.struct(
        "window_end", *WRITE_ORDER, "device_id", *METRIC_VALUE_COLUMNS
    )
    running_aggs = {
        "seen": max_before(F.when(F.col("request_id").isNull(), version_struct))
    }
    responses = with_running_aggregates(
        _union_all(versions, device_requests),
        ["device_id"],
        _TIMELINE_ORDER,
        running_aggs,
    )
    responses = responses.filter("request_id IS NOT NULL").select(
        "request_id", "seen.*"
    )
    rank = F.isnotnull("window_end").cast("int")
    return conform_to_schema(
        responses.withColumn("answer_rank", rank), RESPONSES_SCHEMA
    )


def get_top_n_responses_as_of(
    requests: DataFrame, writes: DataFrame, by_window: Table
) -> DataFrame:
    """Return the latest window's top-N rows as of each request, or rank 0 and nulls if none.

    Each request gets a zero-based sequence number (``turn``), and each row version is visible to a
    range of those numbers. As in a segment tree, the range is split into aligned spans of length
    1, 2, 4, ..., with one top-N list per span. Each request merges the lists of the few spans that
    contain it, which avoids ranking the whole fleet per request.
    """
    top_requests = _select_route_requests(requests, parse_top_n())
    latest_metrics = by_window.read_newest()
    stored = latest_metrics.filter(
        F.col("window_end") == newest_window_end(latest_metrics)
    ).select(*METRIC_COLUMNS)
    running_aggs = {
        "turn": sum_before(F.isnotnull("request_id").cast("long")),
        "newest_end": max_before(F.col("window_end")),
    }
    events = _union_all(stored, writes, top_requests).withColumn("all", F.lit(True))
    events = write_table(
        with_running_aggregates(events, ["all"], _TIMELINE_ORDER, running_aggs)
    )
    max_level = top_requests.count().bit_length()
    level = F.explode(F.lit(list(range(max_level + 1))))

    is_visible = F.col("window_end") >= F.coalesce("newest_end", "window_end")
    version_spans = _explode_aligned_spans(
        _with_end_turn(_build_row_versions(events.filter(is_visible)), 2**max_level),
        level,
    )
    request_spans = (
        events.filter("n > 0 AND newest_end IS NOT NULL")
        .withColumn("level", level)
        .selectExpr(
            "request_id",
            "n",
            "newest_end AS window_end",
            "level",
            "turn >> level AS span",
        )
    )
    candidates = write_table(
        join_requests_to_top_n(
            request_spans, version_spans, ["window_end", "level", "span"]
        )
    )
    rank_order = [F.desc("percentile95"), F.desc("device_id")]
    ranked = with_row_number(candidates, ["request_id"], rank_order, "answer_rank")
    top_lists = ranked.filter("answer_rank <= n")
    responses = top_requests.select("request_id").join(top_lists, "request_id", "left")
    return conform_to_schema(responses.fillna({"answer_rank": 0}), RESPONSES_SCHEMA)


def _select_route_requests(requests: DataFrame, route_param: Column) -> DataFrame:
    """Select a route's distinct requests, aliasing their time to ``written_at`` to sort with writes."""
    parsed_requests = requests.select(
        "request_id", F.col("requested_at").alias("written_at"), route_param
    )
    return write_table(parsed_requests.dropna().distinct())


def _union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _build_row_versions(*dfs: DataFrame) -> DataFrame:
    """Build full row versions from stored rows and writes by forward-filling nulls per key."""
    previous_values = {
        f"earlier_{name}": last_before(F.col(name)) for name in METRIC_VALUE_COLUMNS
    }
    filled_values = {
        name: F.coalesce(name, f"earlier_{name}") for name in METRIC_VALUE_COLUMNS
    }
    versions = with_running_aggregates(
        _union_all(*dfs), METRIC_KEY, WRITE_ORDER, previous_values
    )
    return write_table(versions.withColumns(filled_values).drop(*previous_values))


def _with_end_turn(versions: DataFrame, default_end_turn: int) -> DataFrame:
    """Add the exclusive ``end_turn``: the next version's ``turn``, or ``default_end_turn`` if none."""
    latest_first = [F.desc(name) for name in WRITE_ORDER]
    version_ranges = with_running_aggregates(
        versions, METRIC_KEY, latest_first, {"end_turn": last_before(F.col("turn"))}
    )
    return version_ranges.fillna({"end_turn": default_end_turn})


def _explode_aligned_spans(versions: DataFrame, level: Column) -> DataFrame:
    """Explode each ``[turn, end_turn)`` range into maximal aligned power-of-two spans."""
    # Only boundary spans can be unpaired; the rest merge pairwise into spans at the next level.
    unpaired_spans_sql = (
        "array(if(first % 2 = 1, first, NULL), if(last % 2 = 0, last, NULL))"
    )
    return (
        versions.filter("turn < end_turn")
        .withColumn("level", level)
        .selectExpr(
            "*", "-(-turn >> level) AS first", "(end_turn >> level) - 1 AS last"
        )
        .filter("first <= last")
        .withColumn("spans", F.expr(unpaired_spans_sql))
        .select(
            *METRIC_COLUMNS, "level", F.explode(F.array_compact("spans")).alias("span")
        )
    )
