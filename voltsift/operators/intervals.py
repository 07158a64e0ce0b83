"""Fault reports as half-open time intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, next_midnight
from voltsift.operators.fault_reports import drop_incomplete

INTERVAL_COLUMNS = ("eic", "start_time", "end_time", "fault_type")

# Sentinel for a missing bound: close to the timestamp limit, with headroom for date arithmetic.
_UNBOUNDED_MICROS = 100_000_000 * MICROS_PER_DAY


def time_bounds(readings: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest reading timestamps."""
    return readings.agg(
        F.min("t_utc").alias("min_time"), F.max("t_utc").alias("max_time")
    )


def close_intervals(
    reports: DataFrame, default_start: Column, default_end: Column
) -> DataFrame:
    """Add ``start_time`` and ``end_time`` to the complete reports, filling null bounds with the given defaults.

    A reported start keeps its time of day, whereas a reported end is always extended to the next midnight.
    """
    return drop_incomplete(reports).withColumns(
        {
            "start_time": F.coalesce("fault_start", default_start),
            "end_time": F.coalesce(next_midnight("fault_end"), default_end),
        }
    )


def observed_period(readings: DataFrame) -> tuple[Column, Column]:
    """Return timestamp literals for the earliest reading and one second after the latest."""
    bounds = time_bounds(readings).select(
        F.unix_micros("min_time"), F.unix_micros("max_time") + MICROS_PER_SECOND
    )
    start_micros, end_micros = bounds.collect()[0]
    return _timestamp_literal(start_micros), _timestamp_literal(end_micros)


def unbounded_intervals(reports: DataFrame) -> DataFrame:
    """Build intervals, filling null bounds with sentinels beyond any reading to avoid scanning the readings."""
    return close_intervals(
        reports,
        _timestamp_literal(-_UNBOUNDED_MICROS),
        _timestamp_literal(_UNBOUNDED_MICROS),
    )


def restore_open_ends(intervals: DataFrame) -> DataFrame:
    """Convert the sentinel bounds set by :func:`unbounded_intervals` back to null."""
    start = F.nullif("start_time", _timestamp_literal(-_UNBOUNDED_MICROS))
    end = F.nullif("end_time", _timestamp_literal(_UNBOUNDED_MICROS))
    return intervals.withColumns({"start_time": start, "end_time": end})


def resolve_intervals(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one interval per complete report, filling null bounds from the observed period of ``readings``."""
    return close_intervals(reports, *observed_period(readings)).select(
        *INTERVAL_COLUMNS
    )


def _timestamp_literal(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
