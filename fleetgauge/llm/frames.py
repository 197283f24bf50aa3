"""DataFrame utilities for input cleaning and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.sources.workspace import write_table

# Maximum number of rows, each a pair of longs, in a broadcast id bitmap.
_BITMAP_WORDS = 2**21


def text_or_empty(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value per id, and all rows with a null id.

    Ties are broken by a hash of the whole row, so the result is deterministic. Apart from the ids,
    only rows whose id is likely to be duplicated are shuffled.
    """
    key = F.col(id_column)
    keyed_df = df.filter(key.isNotNull()).select(
        key, text_or_empty(order_by), F.struct("*")
    )
    keyed_df = keyed_df.toDF("id", "text", "row")
    duplicates_df = keyed_df.groupBy("id").count().filter("count > 1")
    if duplicates_df.isEmpty():
        return df
    slot = bitmap_slot("id")
    candidates_df, unique_df = split_by_bitmap(
        keyed_df.select("*", slot), duplicates_df.select(slot)
    )
    rank = F.struct("text", F.xxhash64(F.col("row").cast("string")))
    deduped_df = candidates_df.groupBy("id").agg(F.max_by("row", rank).alias("row"))
    return (
        deduped_df.select("row.*")
        .union(unique_df.select("row.*"))
        .union(df.filter(key.isNull()))
    )


def bitmap_slot(id_column: str) -> Column:
    """Hash an id to its bitmap ``slot`` for :func:`split_by_bitmap`."""
    return F.pmod(F.xxhash64(id_column), F.lit(64 * _BITMAP_WORDS)).alias("slot")


def split_by_bitmap(df: DataFrame, slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``slot`` is in ``slots`` and the rest, without shuffling it.

    Ids can collide on a slot, so the first result gains false positives as the bitmap fills up.
    """
    word = F.expr("slot div 64")
    bit = F.expr("shiftleft(1L, int(slot % 64))")
    bitmap_df = write_table(
        slots.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    )
    joined_df = df.join(F.broadcast(bitmap_df), word == F.col("word"), "left")
    is_set = F.coalesce("bits", F.lit(0)).bitwiseAND(bit) != 0
    return joined_df.filter(is_set).select(df.columns), joined_df.filter(
        ~is_set
    ).select(df.columns)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one task.

    Rows are salted by ``salt_by``. A group's aggregates are replicated only to the salts it uses,
    so small groups avoid needless replication. Keys must not be null. ``df`` is read twice.
    """
    salted_df = _add_salt(df, salt_by)
    groups_df = salted_df.groupBy(*keys).agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    replicated_df = groups_df.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def salted_inner_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join with ``other``, salting the keys of ``df`` as in :func:`with_group_aggregates`."""
    salted_df = _add_salt(df, salt_by)
    salts_df = salted_df.groupBy(*keys).agg(F.collect_set("_salt").alias("_salt"))
    replicated_df = other.join(salts_df, list(keys)).withColumn(
        "_salt", F.explode("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_partitions)))
