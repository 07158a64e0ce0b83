"""Validation of fault reports and their coverage of the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltsift.functions.times import (
    add_micros,
    micros_since_midnight,
    next_midnight,
    utc_day,
)
from voltsift.operators.daily import aggregate_daily
from voltsift.operators.fault_reports import drop_incomplete
from voltsift.operators.intervals import unbounded_intervals
from voltsift.operators.joins import materialize_lookup, stack
from voltsift.operators.labeling import count_by_label, build_fault_timeline
from voltsift.operators.range_join import IntervalLookup
from voltsift.schema import DAY_KEY, FAULT_REPORTS
from voltsift.session import materialize


def audit_reports(
    reports: DataFrame, readings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each distinct report with its occurrence count and its first failed check, or ``ok``."""
    distinct_reports = reports.groupBy(*FAULT_REPORTS).agg(
        F.count("*").alias("n_reports")
    )
    meters = materialize_lookup(
        readings.select("eic", F.lit(True).alias("has_readings")).distinct()
    )
    fault_types = materialize_lookup(
        catalog.select("fault_type", F.lit(True).alias("in_catalog")).distinct()
    )
    status = (
        F.when(F.isnull("eic"), "no_meter")
        .when(F.isnull("fault_type"), "no_type")
        .when(utc_day("fault_start") > utc_day("fault_end"), "inverted")
        .when(F.isnull("has_readings"), "unknown_meter")
        .when(F.isnull("in_catalog"), "unknown_type")
        .otherwise("ok")
    )
    joined = distinct_reports.join(meters, "eic", "left").join(
        fault_types, "fault_type", "left"
    )
    return joined.select(*FAULT_REPORTS, "n_reports", status.alias("status"))


def report_coverage(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the readings and days covered by each distinct complete report.

    Individual readings are never joined to reports. A report covers the rest of its first day and then full days,
    so its coverage is one running total plus the daily totals.
    """
    intervals = materialize(
        unbounded_intervals(reports.select(*FAULT_REPORTS).distinct())
    )
    full_day_lookup = IntervalLookup(
        intervals.withColumn("start_time", next_midnight(add_micros("start_time", -1)))
    )
    daily_totals = aggregate_daily(readings, {"first_time": F.min("t_utc")})
    full_days = full_day_lookup.join(daily_totals, "last_time", "inner")
    intraday_starts = intervals.filter(
        (F.col("fault_start") < F.col("end_time"))
        & (micros_since_midnight("fault_start") > 0)
    )
    first_days = intraday_starts.join(
        _remaining_day_totals(readings, intraday_starts).hint("merge"),
        ["eic", "fault_start"],
    )
    return (
        stack(intervals, first_days, full_days)
        .groupBy(*FAULT_REPORTS)
        .agg(
            F.zeroifnull(F.sum("n_samples")).alias("n_readings"),
            F.count("n_samples").alias("n_days"),
            F.min("first_time").alias("first_reading"),
            F.max("last_time").alias("last_reading"),
        )
    )


def fault_type_summary(
    reports: DataFrame, readings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each fault type's description, report count, and counts of covered readings, days and metering points."""
    label_counts = count_by_label(
        readings,
        build_fault_timeline(reports),
        {"n": F.count("*")},
        [*DAY_KEY, "fault_types"],
    )
    by_type = label_counts.withColumn("fault_type", F.explode("fault_types"))
    daily_counts = by_type.groupBy("fault_type", *DAY_KEY).agg(F.sum("n").alias("n"))
    meter_counts = daily_counts.groupBy("fault_type", "eic").agg(
        F.sum("n").alias("readings"), F.count("*").alias("days")
    )
    report_flags = drop_incomplete(reports).select(
        "fault_type", F.lit(True).alias("is_report")
    )
    descriptions = catalog.filter(F.isnotnull("fault_type")).select(
        "fault_type", "description"
    )
    return (
        stack(descriptions, report_flags, meter_counts)
        .groupBy("fault_type")
        .agg(
            F.min("description").alias("description"),
            F.count("is_report").alias("n_reports"),
            F.zeroifnull(F.sum("readings")).alias("n_readings"),
            F.zeroifnull(F.sum("days")).alias("n_days"),
            F.count("days").alias("n_meters"),
        )
    )


def _remaining_day_totals(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Aggregate each metering point's readings from every distinct report start time to the end of that day.

    To keep the window input small, readings before a day's first start time are filtered out. Readings at or after
    its last start time are pre-aggregated into one row, and those in between into one row per timestamp.
    """
    starts = reports.select("eic", F.col("fault_start").alias("instant"))
    start_days = starts.groupBy("eic", next_midnight("instant").alias("end_time")).agg(
        F.min("instant").alias("start_time"), F.max("instant").alias("last_start")
    )
    lookup = IntervalLookup(materialize(start_days))
    if not lookup.is_broadcast:
        readings = lookup.mark_start_days(readings, "on_start_day").filter(
            "on_start_day"
        )
    matched_readings = lookup.join(readings, how="inner")
    pre_aggregated = (
        stack(
            matched_readings.select(
                "eic", "t_utc", F.least("t_utc", "last_start").alias("instant")
            ),
            starts,
        )
        .groupBy("eic", "instant")
        .agg(
            F.count("t_utc").alias("n_samples"),
            F.min("t_utc").alias("first_time"),
            F.max("t_utc").alias("last_time"),
            F.bool_or(F.isnull("t_utc")).alias("is_start"),
        )
    )
    rest_of_day_window = Window.partitionBy("eic", "day").orderBy(F.desc("instant"))
    running_totals = pre_aggregated.withColumn("day", utc_day("instant")).select(
        "eic",
        F.col("instant").alias("fault_start"),
        "is_start",
        F.sum("n_samples").over(rest_of_day_window).alias("n_samples"),
        F.min("first_time").over(rest_of_day_window).alias("first_time"),
        F.max("last_time").over(rest_of_day_window).alias("last_time"),
    )
    return running_totals.filter(F.col("is_start") & (F.col("n_samples") > 0)).drop(
        "is_start"
    )
