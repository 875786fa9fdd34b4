"""Arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``unix_micros`` and similar functions convert through the session time zone, which shifts
values that fall into a daylight saving gap. These expressions use interval arithmetic instead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.values import ColumnOrName, as_column, floor_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

# Seasonal periods of demand, in hours.
CYCLE_HOURS = {"year": 365 * 24, "week": 7 * 24, "day": 24}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def time_literal(dt: datetime) -> Column:
    """Convert a wall-clock datetime to a ``timestamp_ntz`` literal."""
    return F.lit(dt.isoformat(" ")).cast("timestamp_ntz")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since 1970-01-01 00:00:00."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def epoch_millis(timestamp: ColumnOrName) -> Column:
    """Return whole milliseconds since 1970-01-01 00:00:00."""
    return floor_divide(epoch_micros(timestamp), 1000)


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp. Inverse of :func:`epoch_millis`."""
    return from_epoch_micros(as_column(millis) * 1000)


def epoch_hours(timestamp: ColumnOrName) -> Column:
    """Return whole hours since 1970-01-01 00:00:00."""
    return floor_divide(epoch_micros(timestamp), MICROS_PER_HOUR)


def epoch_weeks(timestamp: ColumnOrName) -> Column:
    """Return whole weeks since 1970-01-01 for a timestamp or date."""
    return floor_divide(F.unix_date(as_column(timestamp).cast("date")), 7)


def from_epoch_hours(hours: ColumnOrName) -> Column:
    """Convert epoch hours to a timestamp. Inverse of :func:`epoch_hours`."""
    return from_epoch_micros(as_column(hours) * MICROS_PER_HOUR)


def floor_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_hours(epoch_hours(timestamp))


def add_hours(timestamp: ColumnOrName, hours: int) -> Column:
    """Add a fixed number of hours to a timestamp."""
    return as_column(timestamp) + F.expr(f"INTERVAL '{hours:d}' HOUR")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def hours_since(timestamp: ColumnOrName, origin: datetime | None) -> Column:
    """Return fractional hours since ``origin``, or null for every row if ``origin`` is None."""
    if origin is None:
        return F.lit(None).cast("double")
    return (
        epoch_micros(timestamp) - epoch_micros(time_literal(origin))
    ) / MICROS_PER_HOUR


def cyclical_features(
    hours: ColumnOrName, cycles: Mapping[str, int] = CYCLE_HOURS
) -> dict[str, Column]:
    """Encode hours as ``<cycle>_sin`` and ``<cycle>_cos`` (six decimals), which are continuous across cycles."""
    features = {}
    for cycle, period in cycles.items():
        angle = as_column(hours) * math.tau / period
        for name, trig_fn in (("sin", F.sin), ("cos", F.cos)):
            # rint stays in floating point, whereas round builds a decimal per value. Adding 0.0 normalizes -0.0.
            features[f"{cycle}_{name}"] = F.rint(trig_fn(angle) * 1e6) / 1e6 + 0.0
    return features


def tick_to_timestamp(
    tick: ColumnOrName, ticks_per_second: int, start: datetime
) -> Column:
    """Convert a sample's tick to a timestamp for a recording that began at ``start``."""
    elapsed_micros = floor_divide(as_column(tick) * MICROS_PER_SECOND, ticks_per_second)
    return time_literal(start) + F.expr(_MICROSECOND) * elapsed_micros


def in_time_range(timestamp: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is between ``start`` (exclusive) and ``end`` (inclusive)."""
    timestamp = as_column(timestamp)
    return (timestamp > time_literal(start)) & (timestamp <= time_literal(end))
