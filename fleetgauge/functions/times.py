"""UTC calendar arithmetic on epoch milliseconds, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_div

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_NTZ_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def period_number(timestamp: Column | str, period_ms: int) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    return floor_div(F.unix_millis(timestamp), period_ms)


def period_start(epoch_ms: Column, period_ms: int) -> Column:
    """Return the start of the UTC period (minute, hour, etc.) containing ``epoch_ms``."""
    return F.timestamp_millis(epoch_ms - F.pmod(epoch_ms, F.lit(period_ms)))


def truncate_to_period(timestamp: Column | str, period_ms: int) -> Column:
    """Truncate a timestamp column to its :func:`period_start`."""
    return period_start(F.unix_millis(timestamp), period_ms)


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def utc_hour_of_day(epoch_ms: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return F.pmod(floor_div(epoch_ms, HOUR_MS), F.lit(24)).cast("int")


def ntz_to_epoch_millis(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to epoch milliseconds."""
    return floor_div(
        F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), timestamp), 1000
    )


def millis_to_wall_clock(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to UTC wall-clock time, as ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", epoch_ms, F.expr(_NTZ_EPOCH))
