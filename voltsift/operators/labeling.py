"""Labelling of readings and days with the faults that cover them.

Overlaps are resolved on the fault log, which is much smaller than the readings. The result is a *timeline* of
disjoint, labelled segments, so each reading matches at most one row. The readings need no aggregation, row ID or
self-join, and are not shuffled at all if the timeline can be broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voltsift.functions.labels import HEALTHY_LABEL, empty_fault_codes, target_columns
from voltsift.functions.times import epoch_day, utc_day
from voltsift.operators.intervals import unbounded_intervals
from voltsift.operators.range_join import IntervalLookup
from voltsift.schema import TARGETS
from voltsift.session import materialize


def build_fault_timeline(reports: DataFrame, for_days: bool = False) -> IntervalLookup:
    """Label and materialize the output of :func:`build_fault_segments` as an interval lookup.

    ``for_days`` skips tuning the salt bucket count per meter, which only pays off when labelling individual readings.
    """
    segments = materialize(
        build_fault_segments(reports).withColumns(target_columns("fault_types"))
    )
    return IntervalLookup(segments, fit_lanes=not for_days)


def build_fault_segments(reports: DataFrame) -> DataFrame:
    """Return disjoint intervals per metering point, each with a constant, non-empty set of active ``fault_types``.

    The times at which any code turns on or off are ranked as boundaries (``cut``), and segment n runs from boundary n
    to n + 1. Each transition is replicated to its two adjacent segments, and an "on" transition also to every segment
    before its "off". Grouping by segment then yields its bounds and codes, at a cost proportional to the output size.
    """
    transitions = _fault_transitions(reports).withColumn(
        "cut", F.dense_rank().over(Window.partitionBy("eic").orderBy("time"))
    )
    last_segment = F.when(
        F.col("is_on"), F.lead("cut").over(_fault_type_window().orderBy("time")) - 1
    ).otherwise(F.col("cut"))
    exploded = transitions.withColumn("last", last_segment).selectExpr(
        "*", "explode(sequence(cut - 1, last)) AS stretch"
    )
    segments = exploded.groupBy("eic", "stretch").agg(
        F.expr("max(time) FILTER (WHERE cut = stretch) AS start_time"),
        F.expr("max(time) FILTER (WHERE cut > stretch) AS end_time"),
        F.expr(
            "sort_array(collect_list(fault_type) FILTER (WHERE is_on AND cut <= stretch)) AS fault_types"
        ),
    )
    return segments.filter(F.size("fault_types") > 0).drop("stretch")


def label_readings(
    readings: DataFrame, timeline: IntervalLookup, time_col: str = "t_utc"
) -> DataFrame:
    """Add or replace ``fault_types`` and both target columns on a batch or streaming DataFrame."""
    labelled = timeline.join(readings.drop("fault_types", *TARGETS), time_col).drop(
        "start_time", "end_time"
    )
    return labelled.withColumns(
        {
            "fault_types": F.coalesce("fault_types", empty_fault_codes()),
            "target_binary": F.coalesce("target_binary", F.lit(0)),
            "target_multiclass": F.coalesce("target_multiclass", F.lit(HEALTHY_LABEL)),
        }
    )


def label_days(days: DataFrame, timeline: IntervalLookup) -> DataFrame:
    """Label daily aggregates with every fault that covers any of their readings. Requires a ``last_time`` column.

    Faults end only at midnight, so a fault that covers any reading of a day also covers the last one.
    """
    return label_readings(days, timeline, "last_time")


def label_day_segments(
    readings: DataFrame, timeline: IntervalLookup, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate readings into *day segments* over which the label is constant, then label each segment.

    A label changes within a day only if a fault starts during it. Any other meter-day is a single segment that is
    aggregated map-side, so only the readings on fault start days are shuffled, as one segment per timestamp.
    """
    flagged = timeline.mark_start_days(readings, "_changes")
    instant = F.when(F.col("_changes"), F.col("t_utc")).alias("_instant")
    segments = flagged.groupBy("eic", utc_day("t_utc").alias("day"), instant)
    aggregated = segments.agg(
        F.max("t_utc").alias("last_time"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return label_days(aggregated.drop("_instant"), timeline)


def count_by_label(
    readings: DataFrame,
    timeline: IntervalLookup,
    counts: Mapping[str, Column],
    group_cols: Sequence[str] = TARGETS,
) -> DataFrame:
    """Compute counts or sums over the readings, grouped by any of the label columns, ``eic`` and ``day``."""
    return (
        partial_aggregates_by_label(readings, timeline, counts, group_cols)
        .groupBy(*group_cols)
        .agg(*[F.sum(c).alias(c) for c in counts])
    )


def partial_aggregates_by_label(
    readings: DataFrame,
    timeline: IntervalLookup,
    aggregates: Mapping[str, Column],
    group_cols: Sequence[str] = TARGETS,
) -> DataFrame:
    """Compute partial aggregates over disjoint subsets of each group of readings, for the caller to merge.

    A broadcast timeline labels the readings without a shuffle. A larger one is joined via :func:`label_day_segments`.
    """
    if not timeline.is_broadcast:
        return label_day_segments(readings, timeline, aggregates).select(
            *group_cols, *aggregates
        )
    labelled = label_readings(readings.withColumn("day", utc_day("t_utc")), timeline)
    return labelled.groupBy(*group_cols).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def apply_late_faults(labelled_days: DataFrame, timeline: IntervalLookup) -> DataFrame:
    """Return only the days that gain a fault code from ``timeline``, relabelled without rescanning the readings."""
    matched = timeline.join(
        labelled_days.withColumnRenamed("fault_types", "_known").drop(*TARGETS),
        "last_time",
        "inner",
    )
    changed = matched.filter(F.size(F.array_except("fault_types", "_known")) > 0)
    relabelled = changed.withColumn(
        "fault_types", F.sort_array(F.array_union("fault_types", "_known"))
    )
    return relabelled.withColumns(target_columns("fault_types")).select(
        *labelled_days.columns
    )


def _fault_transitions(reports: DataFrame) -> DataFrame:
    """Return the on/off transitions per metering point and fault code, merging overlapping and adjacent reports.

    Intervals that start on the same day all last until at least midnight, so they are first merged map-side. This
    limits skew: a meter's windows receive at most one interval per code and day, even if it has most of the reports.
    """
    intervals = unbounded_intervals(reports).filter(
        F.col("start_time") < F.col("end_time")
    )
    by_start_day = intervals.groupBy("eic", "fault_type", epoch_day("start_time")).agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")
    )
    events = by_start_day.repartition("eic").selectExpr(
        "eic",
        "fault_type",
        "stack(2, start_time, true, end_time, false) AS (time, is_on)",
    )
    running_window = (
        _fault_type_window()
        .orderBy("time", F.desc("is_on"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    open_counts = events.withColumn(
        "open", F.expr("sum(if(is_on, 1, -1))").over(running_window)
    )
    return open_counts.filter("open = if(is_on, 1, 0)").drop("open")


def _fault_type_window() -> WindowSpec:
    return Window.partitionBy("eic", "fault_type")
