"""Main text extraction from web pages using per-host wrapper induction.

A host's page trees are aligned by simple tree matching. Content that is constant across pages is
boilerplate, and the article is the slot that holds most of the variable text. Each host has one
wrapper: its distinct page shapes are merged into a template one batch (*cohort*) at a time, and
Spark counts the blocks in each slot across its distinct pages. No task collects all pages of a host.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.llm.frames import text_or_empty
from fleetgauge.llm.html_tree import parse_page, restore_page, runs_of, shape_of
from fleetgauge.llm.html_wrapper import (
    CONSTANT_TEXT_THRESHOLD,
    MIN_PAGES,
    TemplateStats,
    Wrapper,
    merge_shapes,
    slot_numbers,
    tallies,
    text_digest,
)
from fleetgauge.sources.workspace import write_table

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

_TEXT_RUN_TYPE = pa.struct({"blocks": pa.list_(pa.string()), "link_chars": pa.int64()})
_BLOCK_STATS_TYPE = pa.struct(
    {"node": pa.int32(), "block": pa.int64(), "chars": pa.int64()}
)
_PARSED_PAGE_SCHEMA = pa.schema(
    {
        "shape": pa.string(),
        "runs": pa.list_(_TEXT_RUN_TYPE),
        "digest": pa.binary(),
        "tallies": pa.list_(_BLOCK_STATS_TYPE),
    }
)


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from its ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace in a block is collapsed to one space,
    and blocks are joined in page order with two newlines.

    Null or empty HTML yields an empty text. Pages without a host are aligned with each other, and a
    host with fewer than three distinct pages has no constant nodes. Duplicate rows and rows with
    null ids are retained, and other columns are ignored. Pages with the same text are counted once,
    and their blocks are compared as 64-bit hashes.
    """
    host = F.regexp_extract(F.lower(F.trim(text_or_empty("url"))), _HOST_PATTERN, 1)
    df = pages.select(
        "page_id", "url", text_or_empty("html").alias("html"), host.alias("host")
    )
    schema = StructType(
        [*df.drop("html").schema, *from_arrow_schema(_PARSED_PAGE_SCHEMA)]
    )
    parsed = write_table(
        df.mapInArrow(_make_cohort_mapper(_parse_cohort, cohort_pages), schema)
    )

    # Materialize join inputs first so Spark can broadcast them or split a skewed host's rows.
    shapes_df = write_table(parsed.select("host", "shape").distinct())
    templates_df = write_table(_build_host_templates(shapes_df, max(cohort_pages, 2)))
    stats_json = F.to_json(F.struct("template", "counts")).alias("census")
    counts_df = templates_df.join(
        _aggregate_block_counts(parsed, shapes_df.join(templates_df, "host")),
        "host",
        "left",
    )
    stats_df = write_table(counts_df.select("host", stats_json))

    schema = StructType(df.schema.fields[:2]).add("text", "string")
    trees_df = parsed.join(stats_df, "host").select(
        "page_id", "url", "shape", "runs", "census"
    )
    return trees_df.mapInArrow(
        _make_cohort_mapper(_extract_cohort, cohort_pages), schema
    )


def _build_host_templates(shapes: DataFrame, cohort_size: int) -> DataFrame:
    """Build each host's ``template`` by merging cohorts of page shapes in a tree reduction."""
    cohort_count = F.ceil(F.count("*") / cohort_size).alias("cohorts")
    hosts_df = write_table(shapes.groupBy("host").agg(cohort_count))
    cohort = F.pmod(F.xxhash64("shape"), "cohorts").alias("cohort")
    merged_df = shapes.join(hosts_df, "host").select("host", cohort, "shape")
    max_cohorts = hosts_df.agg(F.max("cohorts")).first()[0] or 1
    while True:
        merged_df = merged_df.groupBy("host", "cohort").applyInArrow(
            _merge_cohort, merged_df.schema
        )
        if max_cohorts == 1:
            return merged_df.select("host", F.col("shape").alias("template"))
        merged_df = merged_df.withColumn("cohort", F.expr(f"cohort div {cohort_size}"))
        max_cohorts = -(-max_cohorts // cohort_size)


def _aggregate_block_counts(parsed: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute per-host ``counts`` for :class:`TemplateStats`. ``shapes`` must have ``template``."""
    key = F.unhex(F.sha2("shape", 256)).alias("shape_key")
    slots = F.udf(slot_numbers, "array<int>", useArrow=False)("template", "shape")
    slot_lookup_df = write_table(shapes.select("host", key, slots.alias("slots")))
    deduped_df = parsed.groupBy("host", "digest").agg(
        F.min(F.struct(key, "tallies")).alias("page")
    )
    counts_df = write_table(
        deduped_df.select("host", "page.*")
        .join(slot_lookup_df, ["host", "shape_key"])
        .select("host", "slots", F.inline("tallies"))
        .groupBy("host", F.col("slots")[F.col("node")].alias("slot"), "block")
        .agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"))
        .where(F.col("block").isNull() | (F.col("pages") >= MIN_PAGES))
    )
    totals_df = counts_df.where("block IS NULL").select(
        "host", "slot", F.col("pages").alias("filled")
    )
    return (
        counts_df.join(totals_df, ["host", "slot"])
        .where(F.col("pages") >= CONSTANT_TEXT_THRESHOLD * F.col("filled"))
        .groupBy("host")
        .agg(F.collect_list(F.array("slot", "block", "pages", "chars")).alias("counts"))
    )


def _make_cohort_mapper(
    transform: Callable[[pa.RecordBatch], pa.RecordBatch], size: int
) -> Callable:
    """Create a ``mapInArrow`` function that holds at most ``size`` page trees in memory at once."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                yield transform(batch.slice(start, size))

    return map_batches


def _parse_cohort(cohort: pa.RecordBatch) -> pa.RecordBatch:
    pages = cohort["html"].to_pylist()
    trees = {html: parse_page(html) for html in set(pages)}
    parsed = cohort.drop_columns("html")
    for field, extractor in zip(
        _PARSED_PAGE_SCHEMA, (shape_of, runs_of, text_digest, tallies)
    ):
        values = pa.array([extractor(trees[html]) for html in pages], field.type)
        parsed = parsed.append_column(field, values)
    return parsed


def _merge_cohort(cohort: pa.Table) -> pa.Table:
    template = pa.array([merge_shapes(cohort["shape"].to_pylist())], pa.string())
    return (
        cohort.select(["host", "cohort"]).slice(0, 1).append_column("shape", template)
    )


def _extract_cohort(cohort: pa.RecordBatch) -> pa.RecordBatch:
    texts = []
    for shape, runs, stats in zip(
        *(cohort[c].to_pylist() for c in ("shape", "runs", "census"))
    ):
        page = restore_page(shape, [(run["blocks"], run["link_chars"]) for run in runs])
        texts.append("\n\n".join(_build_wrapper(stats).extract(page)))
    return cohort.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


@lru_cache
def _build_wrapper(census: str) -> Wrapper:
    """Build a wrapper from JSON template stats. A host with no page text has no ``counts``."""
    fields = json.loads(census)
    return Wrapper(census=TemplateStats(fields["template"], fields.get("counts") or ()))
