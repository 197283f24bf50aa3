"""Sliding-window percentiles that shuffle each sample about once, not once per window.

A *sample* is a row with a key, a ``value`` and the range ``first_window`` to ``last_window``.
Consecutive windows form a *block*. A sample is shuffled to the one or two blocks that contain its
windows, and all windows in a block are computed in a single sweep.

No task has to hold an unbounded block. For exact results, an oversized block is aggregated using
counts per value range instead. For approximate results, every *pane* (the samples of a key within
one slide) is first reduced to a digest of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_div, nearest_rank
from fleetgauge.functions.windows import explode_windows, window_range
from fleetgauge.operators.chunks import map_chunks
from fleetgauge.operators.panes import DIGEST_COLUMNS, digest, gathered
from fleetgauge.operators.selection import find_rank_ranges, select_values_at_ranks
from fleetgauge.operators.skew import range_partition, split_hot_keys
from fleetgauge.operators.sweep import Measure, Sweep
from fleetgauge.settings import Windows

# With blocks spanning this many window lengths, a quarter of the samples fall in two blocks.
_WINDOW_LENGTHS_PER_BLOCK = 4


def as_samples(
    df: DataFrame,
    windows: Windows,
    epoch_ms: str = "event_ms",
    value: str = "cpu_usage",
) -> DataFrame:
    """Add the ``value`` and window range columns. Times and values must not be null."""
    return df.withColumns(
        {"value": F.col(value), **window_range(F.col(epoch_ms), windows)}
    )


def sliding_exact(
    samples: DataFrame, key: str, windows: Windows, *measures: Measure
) -> DataFrame:
    """Compute exact measures for each key and ``window`` where any measure has a sample."""
    start_columns = _get_start_columns(measures)
    blocks = explode_blocks(
        samples.select(key, "value", *start_columns, "last_window"), windows
    )
    split = split_hot_keys(blocks, [key, "_block"])
    return split.apply(
        lambda light_df: _aggregate_by_sweep(
            light_df, key, windows, measures, gathered
        ),
        lambda hot_df: _aggregate_by_range_counts(
            hot_df, split.estimated_hot_rows, key, windows, measures
        ),
    )


def sliding_estimates(
    samples: DataFrame, key: str, windows: Windows, *measures: Measure
) -> DataFrame:
    """Approximate :func:`sliding_exact` from one digest per pane, with up to 0.2% rank error."""
    panes = digest(samples, [key, *_get_start_columns(measures), "last_window"])
    return sliding_digests(panes, key, windows, *measures)


def sliding_digests(
    panes: DataFrame, key: str, windows: Windows, *measures: Measure
) -> DataFrame:
    """Compute :func:`sliding_estimates` from precomputed pane digests."""
    panes = panes.select(
        key, *DIGEST_COLUMNS, *_get_start_columns(measures), "last_window"
    )
    return _aggregate_by_sweep(explode_blocks(panes, windows), key, windows, measures)


def sliding_value_ranks(
    samples: DataFrame, queries: DataFrame, key: str, windows: Windows
) -> DataFrame:
    """Rank each query ``value`` among the samples of its key and ``window``.

    Returns the exact ``sample_count`` and the number of samples ``below`` and ``up_to`` the value.
    Counts are additive, so a hot block is salted and its queries are replicated to every bucket.
    """
    columns = [key, "value", "first_window", "last_window"]
    block_keys = [key, "_block"]
    windows_per_block = block_length(windows)
    queries = queries.withColumn(
        "_block", block_index(F.col("window"), windows)
    ).selectExpr(
        *block_keys,
        "value",
        "window AS first_window",
        "window AS last_window",
        "0L AS weight",
    )
    count_columns = ["sample_count", "below", "up_to"]
    schema = _runs_schema(queries, key, dict.fromkeys(count_columns, "bigint"))
    split = split_hot_keys(explode_blocks(samples.select(columns), windows), block_keys)

    def compute_ranks(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        ranks = map_chunks(
            df,
            group_keys,
            lambda chunk: Sweep(chunk, key, windows_per_block).standings(),
            schema,
        )
        ranks = ranks.filter("sample_count > 0")
        return ranks.selectExpr(key, "first_window AS window", *count_columns)

    def rank_unsalted(light_df: DataFrame) -> DataFrame:
        return compute_ranks(
            queries.unionByName(light_df.withColumn("weight", F.lit(1))), block_keys
        )

    def rank_salted(hot_df: DataFrame) -> DataFrame:
        weighted = hot_df.groupBy(hot_df.columns).agg(F.count("*").alias("weight"))
        salted = split.in_every_piece(queries).unionByName(
            split.dealt_out(weighted, columns)
        )
        partial_ranks = compute_ranks(salted, [*block_keys, "_piece"]).groupBy(
            key, "window"
        )
        return partial_ranks.agg(*[F.sum(name).alias(name) for name in count_columns])

    return split.apply(rank_unsalted, rank_salted)


def block_length(windows: Windows) -> int:
    """Return the number of windows in a block."""
    return _WINDOW_LENGTHS_PER_BLOCK * windows.overlap


def block_index(window: Column, windows: Windows) -> Column:
    """Return the index of the block that contains ``window``."""
    return floor_div(window, block_length(windows))


def explode_blocks(samples: DataFrame, windows: Windows) -> DataFrame:
    """Explode each sample into one row per ``_block`` that can contain one of its windows."""
    last = F.col("last_window")
    blocks = F.sequence(
        block_index(last - (windows.overlap - 1), windows), block_index(last, windows)
    )
    return samples.withColumn("_block", F.explode(blocks))


def _get_start_columns(measures: Sequence[Measure]) -> list[str]:
    return sorted({measure.since for measure in measures})


def _runs_schema(samples: DataFrame, key: str, fields: Mapping[str, str]) -> str:
    run_fields = {
        key: dict(samples.dtypes)[key],
        "first_window": "bigint",
        "last_window": "bigint",
    }
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in {**run_fields, **fields}.items()
    )


def _aggregate_by_sweep(
    blocks: DataFrame,
    key: str,
    windows: Windows,
    measures: Sequence[Measure],
    pack: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    fields = {}
    for measure in measures:
        fields |= {measure.count: "bigint"} | dict.fromkeys(measure.ranks, "double")
    schema = _runs_schema(blocks, key, fields)
    windows_per_block = block_length(windows)

    def sweep_chunk(chunk: pa.Table) -> pa.Table:
        return Sweep(chunk, key, windows_per_block).runs(measures)

    runs = map_chunks(blocks, [key, "_block"], sweep_chunk, schema, pack)
    return runs.select(key, explode_windows(), *fields)


def _aggregate_by_range_counts(
    blocks: DataFrame,
    estimated_rows: int,
    key: str,
    windows: Windows,
    measures: Sequence[Measure],
) -> DataFrame:
    """Count samples per window and value range, then fetch only the ranges with a target rank."""
    series_keys = [key, "_block", "_measure"]
    group_keys = [*series_keys, "window"]
    ranks = {name: rank for m in measures for name, rank in m.ranks.items()}
    ranks = ranks or {"_smallest": nearest_rank(0)}

    order_by = [key, "_block", "value", *_get_start_columns(measures), "last_window"]
    measure_starts = F.posexplode(F.array(*[m.since for m in measures])).alias(
        "_measure", "_since"
    )
    block_start = F.col("_block") * block_length(windows)
    value_counts = (
        range_partition(blocks.groupBy(*order_by).count(), order_by, estimated_rows)
        .select("*", measure_starts)
        .withColumn("_since", F.greatest("_since", block_start))
        .withColumn(
            "last_window",
            F.least("last_window", block_start + (block_length(windows) - 1)),
        )
        .filter("_since <= last_window")
    )
    total_count = F.sum("count").alias("count")
    range_counts = (
        value_counts.groupBy(*series_keys, "_range", "_since", "last_window")
        .agg(total_count)
        .select(*series_keys, "_range", "count", explode_windows("_since"))
        .groupBy(*group_keys, "_range")
        .agg(total_count)
    )
    candidates = value_counts.join(
        find_rank_ranges(range_counts, group_keys, ranks), [*series_keys, "_range"]
    )
    rank_values = select_values_at_ranks(
        candidates.filter("window BETWEEN _since AND last_window"), group_keys, ranks
    )

    def pivot_measure(index: int, column: str) -> Column:
        return F.max(F.when(F.col("_measure") == index, F.col(column)))

    columns = []
    for index, measure in enumerate(measures):
        columns.append(
            F.coalesce(pivot_measure(index, "_total"), F.lit(0)).alias(measure.count)
        )
        columns.extend(pivot_measure(index, name).alias(name) for name in measure.ranks)
    return rank_values.groupBy(key, "window").agg(*columns)
