"""Data profiling for readings: class balance, missing values, distributions and previews."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltsift.functions.moments import (
    pooled_statistics,
    power_sums,
    statistics_from_power_sums,
)
from voltsift.functions.statistics import channel_statistics, is_missing, nan_to_null
from voltsift.functions.times import utc_day
from voltsift.operators.joins import materialize_lookup
from voltsift.operators.labeling import label_readings, label_day_segments
from voltsift.operators.quantiles import Quantile, column_quantiles
from voltsift.operators.range_join import IntervalLookup
from voltsift.schema import CHANNELS, TARGETS
from voltsift.session import materialize

PROFILE_RANK_ERROR = 0.0001

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_SUMMARY_STATISTICS = {
    "n_valid": "count",
    "mean": "avg",
    "stddev": "stddev",
    "min_value": "min",
    "max_value": "max",
}


def aggregate_by_channel(
    readings: DataFrame,
    build_aggregates: Callable[[str], Mapping[str, Column]],
    channels: Sequence[str] = CHANNELS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and channel. Channels are aggregated in one pass, and only the result is unpivoted."""
    channel_structs = [
        F.struct(
            F.lit(channel).alias("attribute"),
            *[expr.alias(name) for name, expr in build_aggregates(channel).items()],
        )
        for channel in channels
    ]
    return (
        readings.groupBy(*group_cols)
        .agg(F.array(*channel_structs).alias("channels"))
        .select(*group_cols, F.inline("channels"))
    )


def class_distribution(
    labelled: DataFrame, count_col: str, group_cols: Sequence[str] = TARGETS
) -> DataFrame:
    """Count the rows in each class."""
    return labelled.groupBy(*group_cols).agg(F.count("*").alias(count_col))


def describe_channels(
    readings: DataFrame,
    channels: Sequence[str] = CHANNELS,
    rank_error: float = PROFILE_RANK_ERROR,
) -> DataFrame:
    """Compute counts, moments, min/max and quartiles per channel. NaN is included and sorts above every number."""
    quartiles = column_quantiles(readings, channels, profile_quartiles(rank_error))
    sums = readings.agg(
        *[expr.alias(name) for name, expr in summary_aggregates(quartiles).items()]
    )
    return describe_from_aggregates(sums, quartiles)


def profile_quartiles(rank_error: float = PROFILE_RANK_ERROR) -> list[Quantile]:
    """Return the specifications of the three quartiles reported in a channel summary."""
    return [
        Quantile(probability, rank_error, with_nan=True)
        for probability in _QUARTILES.values()
    ]


def summary_aggregates(
    quartiles: Mapping[str, Sequence[float | None]],
) -> dict[str, Column]:
    """Build the aggregate expressions a channel summary needs besides :func:`profile_quartiles`, for use in any scan."""
    aggregates = {}
    for channel, (_, median, _) in quartiles.items():
        aggregates |= power_sums(
            channel, median if median and math.isfinite(median) else 0.0
        )
        aggregates[f"{channel}_missing"] = F.count_if(is_missing(channel))
    return aggregates


def describe_from_aggregates(
    partial_sums: DataFrame, quartiles: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Merge any number of :func:`summary_aggregates` rows into the output of :func:`describe_channels`."""

    def build_summary(channel: str) -> dict[str, Column]:
        statistics = statistics_from_power_sums(channel)
        return {
            "n_missing": F.sum(f"{channel}_missing"),
            "n_values": statistics["count"],
            "mean": statistics["avg"],
            "stddev": statistics["stddev"],
            "min_value": statistics["min"],
            **{
                name: F.lit(value).cast("double")
                for name, value in zip(_QUARTILES, quartiles[channel], strict=True)
            },
            "max_value": statistics["max"],
            "skewness": statistics["skewness"],
            "kurtosis": statistics["kurtosis"],
        }

    return aggregate_by_channel(partial_sums, build_summary, list(quartiles))


def compare_channels(
    readings: DataFrame, group_cols: Sequence[str], channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Compute summary statistics of each channel's valid values per group."""

    def build_summary(channel: str) -> dict[str, Column]:
        return _summary_columns(F.count("*"), channel_statistics(nan_to_null(channel)))

    return aggregate_by_channel(readings, build_summary, channels, group_cols)


def compare_classes(
    readings: DataFrame, timeline: IntervalLookup, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Compute :func:`compare_channels` per fault combination, pre-aggregating if the timeline cannot be broadcast."""
    if timeline.is_broadcast:
        return compare_channels(label_readings(readings, timeline), TARGETS, channels)
    partial_aggs = {
        f"{c}_{name}": channel_statistics(nan_to_null(c))[name]
        for c in channels
        for name in _SUMMARY_STATISTICS.values()
    }
    segments = materialize(
        label_day_segments(
            readings, timeline, {"n": F.count("*"), **partial_aggs}
        ).select(*TARGETS, "n", *partial_aggs)
    )
    means = [
        F.expr(f"try_divide(sum({c}_avg * {c}_count), sum({c}_count)) AS {c}_mean")
        for c in channels
    ]
    segments_with_means = segments.join(
        materialize_lookup(segments.groupBy(*TARGETS).agg(*means)), list(TARGETS)
    )

    def build_summary(channel: str) -> dict[str, Column]:
        return _summary_columns(
            F.sum("n"), pooled_statistics(channel, f"{channel}_mean")
        )

    return aggregate_by_channel(segments_with_means, build_summary, channels, TARGETS)


def missing_by_day(
    readings: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Compute missing counts and the min/max of valid values per UTC day and channel, in batch or streaming."""

    def build_aggregates(channel: str) -> dict[str, Column]:
        return {
            "n_readings": F.count("*"),
            "n_missing": F.count_if(is_missing(channel)),
            "min_value": F.min(nan_to_null(channel)),
            "max_value": F.max(nan_to_null(channel)),
        }

    return aggregate_by_channel(
        readings.withColumn("day", utc_day("t_utc")),
        build_aggregates,
        channels,
        ["day"],
    )


def top_n_rows(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task keeps only its own top ``n``, avoiding a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def _summary_columns(
    n_rows: Column, statistics: Mapping[str, Column]
) -> dict[str, Column]:
    return {
        "n_missing": n_rows - statistics["count"],
        **{alias: statistics[name] for alias, name in _SUMMARY_STATISTICS.items()},
    }
