"""Event validation rules. Expects columns ``device_id``, ``event_ms`` and ``cpu_usage``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite

# Upper bound on event time, in the year 2096. Larger values come from clocks that report
# microseconds, and a single one would advance the watermark past every window.
EVENT_MS_LIMIT = 4_000_000_000_000


def _has_valid_time() -> Column:
    return (F.col("event_ms") > 0) & (F.col("event_ms") < EVENT_MS_LIMIT)


def is_valid_event() -> Column:
    """Return a predicate for valid events. Empty ids and usage outside 0 to 100 are accepted."""
    return F.col("device_id").isNotNull() & _has_valid_time() & is_finite("cpu_usage")


def event_validation_error(time_error_code: str = "bad_time") -> Column:
    """Return the error code of the first failed check, or null if the event is valid."""
    return (
        F.when(F.col("device_id").isNull(), "bad_device")
        .when(~_has_valid_time().eqNullSafe(True), time_error_code)
        .when(~is_finite("cpu_usage").eqNullSafe(True), "bad_usage")
    )
