"""Aggregation of readings to one row per metering point and UTC day.

Every aggregate has a fixed-size buffer that is combined map-side, so a skewed metering point or day shuffles only
one row per key and task.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.functions.moments import merge_partial_aggregates, pooled_statistics
from voltsift.functions.statistics import channel_statistics, is_missing
from voltsift.functions.times import (
    MICROS_PER_DAY,
    micros_since_midnight,
    integer_divide,
    utc_day,
)
from voltsift.operators.cleaning import ChannelLimits, clean
from voltsift.operators.joins import stack
from voltsift.operators.labeling import label_days, partial_aggregates_by_label
from voltsift.operators.ordering import with_row_number
from voltsift.operators.range_join import IntervalLookup
from voltsift.schema import (
    CHANNELS,
    DAY_KEY,
    DAY_STATISTICS,
    READINGS_PER_DAY,
    TARGETS,
    statistic_columns,
)
from voltsift.session import materialize

_SLOTS_PER_WORD = 48


def aggregate_daily(
    readings: DataFrame,
    aggregates: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_samples``, ``last_time`` and the given aggregates per metering point, day and ``by`` columns.

    ``last_time`` is required for labelling.
    """
    return readings.groupBy("eic", utc_day("t_utc").alias("day"), *by).agg(
        F.count("*").alias("n_samples"),
        F.max("t_utc").alias("last_time"),
        *[aggregate.alias(name) for name, aggregate in (aggregates or {}).items()],
    )


def channel_aggregates(
    channels: Sequence[str] = CHANNELS, names: Sequence[str] = DAY_STATISTICS
) -> dict[str, Column]:
    """Build the ``<channel>_<name>`` aggregate expressions for :func:`aggregate_daily`."""
    by_channel = {channel: channel_statistics(channel) for channel in channels}
    return {
        f"{channel}_{name}": aggregates[name]
        for channel, aggregates in by_channel.items()
        for name in names
    }


def is_complete(min_samples: int = READINGS_PER_DAY) -> Column:
    """Check whether a day has at least ``min_samples`` rows. Duplicates count, and there is no upper limit."""
    return F.col("n_samples") >= min_samples


def filter_complete_days(
    days: DataFrame, min_samples: int = READINGS_PER_DAY
) -> DataFrame:
    """Keep the days that satisfy :func:`is_complete`."""
    return days.filter(is_complete(min_samples))


def has_constant_channel(channels: Sequence[str] = CHANNELS) -> Column:
    """Check whether any channel is constant over the day, which leaves its skewness and kurtosis undefined."""
    return reduce(
        operator.or_,
        [F.col(f"{channel}_min") == F.col(f"{channel}_max") for channel in channels],
    )


def compute_daily_features(
    readings: DataFrame,
    limits: Sequence[ChannelLimits],
    min_samples: int = READINGS_PER_DAY,
) -> DataFrame:
    """Compute statistics of the cleaned channels for each complete day."""
    channels = [limit.attribute for limit in limits]
    return filter_complete_days(
        aggregate_daily(clean(readings, limits), channel_aggregates(channels)),
        min_samples,
    )


def daily_profiles(
    readings: DataFrame,
    timeline: IntervalLookup,
    limits: Sequence[ChannelLimits],
    min_samples: int = READINGS_PER_DAY,
) -> DataFrame:
    """Build the training dataset: the output of :func:`compute_daily_features` with both target columns."""
    labelled = label_days(
        compute_daily_features(readings, limits, min_samples), timeline
    )
    columns = statistic_columns([limit.attribute for limit in limits])
    return labelled.select(
        *DAY_KEY, "n_samples", "target_binary", *columns, "target_multiclass"
    )


def class_attrition(
    readings: DataFrame, timeline: IntervalLookup, limits: Sequence[ChannelLimits]
) -> DataFrame:
    """Count the readings, days, complete days and usable days per class, sorted by class.

    A day is usable if it is complete and has no constant channel.
    """
    channels = [limit.attribute for limit in limits]
    aggregates = {
        "n_samples": F.count("*"),
        "time_max": F.max("t_utc"),
        **channel_aggregates(channels, ["min", "max"]),
    }
    partials = materialize(
        partial_aggregates_by_label(
            clean(readings, limits), timeline, aggregates, [*DAY_KEY, *TARGETS]
        )
    )
    days = (
        partials.groupBy(*DAY_KEY)
        .agg(*merge_partial_aggregates(aggregates))
        .withColumnRenamed("time_max", "last_time")
    )
    quality_flags = {
        "complete": is_complete(),
        "usable": is_complete() & ~has_constant_channel(channels),
    }
    flagged_days = (
        label_days(days, timeline)
        .withColumns(quality_flags)
        .select(*TARGETS, *quality_flags)
    )
    class_counts = (
        stack(partials.select(*TARGETS, "n_samples"), flagged_days)
        .groupBy(*TARGETS)
        .agg(
            F.zeroifnull(F.sum("n_samples")).alias("n_readings"),
            F.count("complete").alias("n_days"),
            F.count_if("complete").alias("n_complete_days"),
            F.count_if("usable").alias("n_usable_days"),
        )
    )
    numbered = with_row_number(class_counts, TARGETS, "position")
    return numbered.select(
        F.col("position").cast("int"), *class_counts.columns
    ).orderBy("position")


def day_completeness(readings: DataFrame) -> DataFrame:
    """Compare each day's row count with its number of occupied ten-minute slots.

    Slots are tracked in a three-word bitmap to avoid a distinct count.
    """
    slot = integer_divide(
        micros_since_midnight("t_utc"), MICROS_PER_DAY // READINGS_PER_DAY
    ).cast("int")
    bitmap_words = {
        f"slots_{word}": F.expr(
            f"bit_or(if(slot div {_SLOTS_PER_WORD} = {word}, 1L << slot % {_SLOTS_PER_WORD}, 0))"
        )
        for word in range(READINGS_PER_DAY // _SLOTS_PER_WORD)
    }
    n_slots = sum(F.bit_count(word) for word in bitmap_words)
    return aggregate_daily(readings.withColumn("slot", slot), bitmap_words).select(
        *DAY_KEY,
        "n_samples",
        n_slots.alias("n_slots"),
        is_complete().alias("is_complete"),
        (is_complete() & (n_slots < READINGS_PER_DAY)).alias("hides_gaps"),
    )


def meter_quality(readings: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Summarize each metering point's time range, reading and day counts, and missing values per channel."""
    missing_counts = {
        f"{channel}_missing": F.count_if(is_missing(channel)) for channel in channels
    }
    return (
        aggregate_daily(readings, {"first_time": F.min("t_utc"), **missing_counts})
        .groupBy("eic")
        .agg(
            F.sum("n_samples").alias("n_readings"),
            F.min("first_time").alias("min_time"),
            F.max("last_time").alias("max_time"),
            F.count("*").alias("n_days"),
            F.count_if(is_complete()).alias("n_complete_days"),
            *[F.sum(name).alias(name) for name in missing_counts],
        )
    )


def merge_daily_aggregates(
    partials: DataFrame,
    channels: Sequence[str] = CHANNELS,
    others: Sequence[Column] = (),
) -> DataFrame:
    """Merge each day's partial aggregates, as if their readings had been aggregated together.

    ``partials`` is expected to have few rows per day and must contain the ``POOLED_STATISTICS`` of each channel.
    ``others`` are additional aggregate expressions.
    """
    day_window = f"OVER (PARTITION BY {', '.join(DAY_KEY)})"
    means = {
        f"{name}_mean": F.expr(
            f"try_divide(sum({name}_avg * {name}_count) {day_window}, sum({name}_count) {day_window})"
        )
        for name in channels
    }
    pooled = [
        aggregate.alias(f"{channel}_{name}")
        for channel in channels
        for name, aggregate in pooled_statistics(channel, f"{channel}_mean").items()
    ]
    by_day = partials.withColumns(means).groupBy(*DAY_KEY)
    return by_day.agg(F.sum("n_samples").alias("n_samples"), *pooled, *others)
