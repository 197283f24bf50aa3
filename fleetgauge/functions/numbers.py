"""Exact integer arithmetic and rank calculations for percentiles."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Compute integer floor division, exact for values within 2**62 of zero.

    Spark's ``div`` truncates towards zero, so the value is first shifted to be positive.
    """
    bias = 2**62 // divisor
    return F.call_function("div", value + bias * divisor, F.lit(divisor)) - bias


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def clamp(value: Column | str, low: Column | str, high: Column | str) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, low), high)


@dataclass(frozen=True)
class Rank:
    """A rank among ``n`` sorted values: ``(n * factor + offset) // divisor``, clamped to [1, n].

    Integer arithmetic avoids rounding errors. In floating point, ``ceil(0.07 * 100)`` is 8.
    """

    factor: int
    offset: int
    divisor: int

    def of(self, n: Column) -> Column:
        scaled = n.cast("long") * self.factor + self.offset
        return clamp(F.call_function("div", scaled, F.lit(self.divisor)), F.lit(1), n)

    def of_array(self, n: np.ndarray) -> np.ndarray:
        return np.clip((n * self.factor + self.offset) // self.divisor, 1, n)


def nearest_rank(fraction: float) -> Rank:
    """Return the rank ``ceil(fraction * n)``, so the percentile is always an observed value."""
    numerator, denominator = _to_integer_ratio(fraction)
    return Rank(numerator, denominator - 1, denominator)


def neighbour_ranks(fraction: float) -> tuple[Rank, Rank]:
    """Return the two ranks around position ``1 + fraction * (n - 1)``, for :func:`interpolate`."""
    numer, denom = _to_integer_ratio(fraction)
    return Rank(numer, denom - numer, denom), Rank(numer, 2 * denom - numer, denom)


def interpolate(fraction: float, n: Column, lower: Column, upper: Column) -> Column:
    """Linearly interpolate the percentile between the values at :func:`neighbour_ranks`."""
    numerator, denominator = _to_integer_ratio(fraction)
    weight = F.pmod((n - 1) * numerator, F.lit(denominator)) / denominator
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def _to_integer_ratio(fraction: float) -> tuple[int, int]:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must lie between 0 and 1, got {fraction}")
    return Fraction(fraction).limit_denominator(1_000_000).as_integer_ratio()
