"""Interval join of readings to the individual reports that cover them, for when merged labels are not enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.operators.intervals import (
    INTERVAL_COLUMNS,
    close_intervals,
    observed_period,
)
from voltsift.operators.joins import stack
from voltsift.operators.labeling import build_fault_timeline
from voltsift.operators.range_join import SkewTiers, IntervalLookup
from voltsift.session import materialize

HOT_METER_THRESHOLD = 2_000


def interval_join(
    readings: DataFrame, reports: DataFrame, hot_above: int = HOT_METER_THRESHOLD
) -> DataFrame:
    """Left join each reading to every report that covers it. Unmatched readings appear once, with nulls.

    Duplicate reports are collapsed into one row with a count for the join. Intervals are clipped to the readings'
    time range, so reports outside it add no join cost.

    An outer join can split a skewed key only on the readings side. Meters with more than ``hot_above`` reports use an
    inner join, which can split both sides, plus an anti join against the merged timeline for unmatched readings.
    """
    intervals = materialize(_observed_intervals(readings, reports))
    if hot_meters := SkewTiers(intervals, [hot_above]):

        def filter_meters(df: DataFrame, hot: bool) -> DataFrame:
            return (
                hot_meters.graded(df).filter(F.col("_grade") == int(hot)).drop("_grade")
            )

        hot_readings = filter_meters(readings, hot=True).repartition(
            readings.sparkSession.sparkContext.defaultParallelism
        )
        joined = stack(
            IntervalLookup(filter_meters(intervals, hot=False)).join(
                filter_meters(readings, hot=False)
            ),
            IntervalLookup(filter_meters(intervals, hot=True)).join(
                hot_readings, how="inner"
            ),
            build_fault_timeline(filter_meters(reports, hot=True)).join(
                filter_meters(readings, hot=True), how="left_anti"
            ),
        )
    else:
        joined = IntervalLookup(intervals).join(readings)
    exploded = joined.withColumn(
        "_copy", F.explode_outer(F.sequence(F.lit(1), "_report.count"))
    )
    return exploded.select(
        *readings.columns, *[f"_report.{name}" for name in INTERVAL_COLUMNS[1:]]
    )


def _observed_intervals(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Deduplicate intervals and clip them to the readings' time range. ``_report`` keeps the unclipped row and count."""
    earliest, latest = observed_period(readings)
    deduplicated = (
        close_intervals(reports, earliest, latest).groupBy(*INTERVAL_COLUMNS).count()
    )
    return deduplicated.select(
        "eic",
        F.greatest("start_time", earliest).alias("start_time"),
        F.least("end_time", latest).alias("end_time"),
        F.struct(*INTERVAL_COLUMNS[1:], "count").alias("_report"),
    ).filter("start_time < end_time")
