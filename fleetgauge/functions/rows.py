"""Helpers for projecting, merging and ordering rows."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# About 146,000 years, so that a timestamp and a long tiebreaker fit in one 38-digit decimal.
_MAX_EPOCH_US = 2**62


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project expensive columns so that downstream filters do not re-evaluate them.

    Catalyst pushes a filter through a projection by inlining the projection's expressions, but it
    never pushes a filter on generated columns through a generator.
    """
    return F.inline(
        F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    )


def coalesce_structs(
    primary: Column, fallback: Column, fields: Sequence[str]
) -> Column:
    """Coalesce two structs field by field, preferring non-null values from ``primary``."""
    return F.struct(
        *[F.coalesce(primary[name], fallback[name]).alias(name) for name in fields]
    )


def encode_sort_key(time_col: str, tiebreaker_col: str) -> Column:
    """Encode a timestamp and a long tiebreaker as a single decimal sort key, nulls first.

    Spark can use hash aggregation for the min or max of a decimal, while a struct forces a sort.
    """
    time_us = F.least(
        F.greatest(F.unix_micros(time_col), F.lit(-_MAX_EPOCH_US)), F.lit(_MAX_EPOCH_US)
    )
    shifted = time_us.cast("decimal(19, 0)") * F.lit(Decimal(2**64))
    return shifted + F.coalesce(tiebreaker_col, F.lit(-(2**63)))


def last_non_null(value: Column, sort_key: Column) -> Column:
    """Aggregate to the last non-null value, ordered by ``sort_key``."""
    return F.max_by(value, F.when(value.isNotNull(), sort_key))
