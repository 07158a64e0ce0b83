"""UTC date and time helpers that use integer arithmetic to stay independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_MICRO = 1_000
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def integer_divide(value: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero. ``/`` would cast to double and lose precision."""
    return F.call_function("div", value, F.lit(divisor))


def micros_since_midnight(timestamp: Column | str) -> Column:
    """Return the microseconds since the UTC midnight at or before ``timestamp``."""
    return F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_DAY))


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01, negative for earlier timestamps."""
    return integer_divide(
        F.unix_micros(timestamp) - micros_since_midnight(timestamp), MICROS_PER_DAY
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(epoch_day(timestamp).cast("int"))


def next_midnight(timestamp: Column | str) -> Column:
    """Return the first UTC midnight strictly after ``timestamp``."""
    return F.timestamp_micros((epoch_day(timestamp) + 1) * MICROS_PER_DAY)


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add ``micros`` microseconds to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def timestamp_from_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, truncating toward zero to microsecond precision."""
    return F.timestamp_micros(integer_divide(nanos, NANOS_PER_MICRO))


def lost_nanos(nanos: Column) -> Column:
    """Return the nanoseconds that :func:`timestamp_from_nanos` truncates, with the same sign as ``nanos``."""
    return (nanos % NANOS_PER_MICRO).cast("int")
