"""Outlier clipping and median imputation. Fitting and applying are separate, so limits can be stored and reused."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.functions.statistics import nan_to_null
from voltsift.operators.labeling import partial_aggregates_by_label
from voltsift.operators.profiling import aggregate_by_channel, profile_quartiles
from voltsift.operators.quantiles import Quantile, column_quantiles
from voltsift.operators.range_join import IntervalLookup
from voltsift.schema import CHANNELS
from voltsift.session import create_small_dataframe

IQR_MULTIPLIER = 1.5
QUARTILE_RANK_ERROR = 0.01
MEDIAN_RANK_ERROR = 0.001


class EmptyChannelError(ValueError):
    """Raised when a channel cannot be fitted because all its values are null or NaN."""


class ChannelLimits(NamedTuple):
    """One channel's quartiles, its outlier bounds and the median of its clipped values."""

    attribute: str
    q1: float
    q3: float
    lower: float
    upper: float
    median: float


def fit_limits(
    readings: DataFrame,
    channels: Sequence[str] = CHANNELS,
    exact: bool = False,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> list[ChannelLimits]:
    """Fit outlier bounds and medians for all channels together."""
    by_channel = _compute_validated_quantiles(
        readings, channels, _limit_quantiles(exact)
    )
    return [
        _limits_from_quantiles(channel, *values, iqr_multiplier)
        for channel, values in by_channel.items()
    ]


def fit_limits_and_quartiles(
    readings: DataFrame,
) -> tuple[list[ChannelLimits], dict[str, list]]:
    """Compute the default limits and the quartiles for profiling the raw channels in the same scan."""
    by_channel = _compute_validated_quantiles(
        readings, CHANNELS, [*_limit_quantiles(exact=False), *profile_quartiles()]
    )
    limits = [
        _limits_from_quantiles(channel, *values[:3], IQR_MULTIPLIER)
        for channel, values in by_channel.items()
    ]
    return limits, {channel: values[3:] for channel, values in by_channel.items()}


def compute_iqr_bounds(
    q1: float, q3: float, iqr_multiplier: float = IQR_MULTIPLIER
) -> tuple[float, float]:
    """Return the lower and upper bounds outside which a reading is an outlier."""
    return q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)


def fit_medians(
    readings: DataFrame, channels: Sequence[str] = CHANNELS, exact: bool = False
) -> dict[str, float]:
    """Compute each channel's lower median, ignoring null and NaN."""
    quantiles = [Quantile(0.5, 0.0 if exact else MEDIAN_RANK_ERROR)]
    return {
        channel: median
        for channel, (median,) in _compute_validated_quantiles(
            readings, channels, quantiles
        ).items()
    }


def mask_nan(readings: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Replace NaN with null, so that later steps treat it as missing rather than as a high outlier."""
    return readings.withColumns({channel: nan_to_null(channel) for channel in channels})


def clip_outliers(readings: DataFrame, limits: Sequence[ChannelLimits]) -> DataFrame:
    """Clip values to their bounds, preserving nulls. NaN sorts above every number, so it becomes the upper bound."""
    return readings.withColumns(
        {limit.attribute: _clip_channel(limit) for limit in limits}
    )


def fill_missing(readings: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Replace null and NaN in each channel of ``values`` with its fill value."""
    return readings.withColumns(
        {
            name: F.coalesce(nan_to_null(name), F.lit(value))
            for name, value in values.items()
        }
    )


def clean(readings: DataFrame, limits: Sequence[ChannelLimits]) -> DataFrame:
    """Clip outliers, then fill nulls with the median. A pure projection, so it works in batch and streaming."""
    return readings.withColumns(
        {
            limit.attribute: F.coalesce(_clip_channel(limit), F.lit(limit.median))
            for limit in limits
        }
    )


def cleaning_impact(
    readings: DataFrame, limits: Sequence[ChannelLimits], timeline: IntervalLookup
) -> DataFrame:
    """Count the values per channel that cleaning would fill, clip or keep, split by healthy and faulty readings."""
    aggregates = {limit.attribute: _impact_aggregates(limit) for limit in limits}
    counts = {
        f"{channel}_{name}": count
        for channel, metrics in aggregates.items()
        for name, count in metrics.items()
    }
    subtotals = partial_aggregates_by_label(
        readings, timeline, counts, ["target_binary"]
    )

    def sum_subtotals(channel: str) -> dict[str, Column]:
        return {name: F.sum(f"{channel}_{name}") for name in aggregates[channel]}

    return aggregate_by_channel(
        subtotals, sum_subtotals, list(aggregates), ["target_binary"]
    )


def limits_to_frame(spark: SparkSession, limits: Sequence[ChannelLimits]) -> DataFrame:
    """Convert limits to a DataFrame with one row per channel, for reporting and storage."""
    schema = "attribute string, q1 double, q3 double, lower double, upper double, median double"
    return create_small_dataframe(spark, limits, schema)


def limits_from_frame(limits_df: DataFrame) -> list[ChannelLimits]:
    """Collect the limits from a DataFrame created by :func:`limits_to_frame`."""
    return [
        ChannelLimits(*row)
        for row in limits_df.select(*ChannelLimits._fields).collect()
    ]


def _limit_quantiles(exact: bool) -> list[Quantile]:
    quartile_error, median_error = (
        (0.0, 0.0) if exact else (QUARTILE_RANK_ERROR, MEDIAN_RANK_ERROR)
    )
    return [
        Quantile(0.25, quartile_error),
        Quantile(0.75, quartile_error),
        Quantile(0.5, median_error, with_nan=True),
    ]


def _limits_from_quantiles(
    channel: str, q1: float, q3: float, median: float, iqr_multiplier: float
) -> ChannelLimits:
    """Derive a channel's limits from its raw quantiles.

    Clipping preserves order and maps NaN to the upper bound. The median of the clipped values therefore equals the
    clipped median of the raw values with NaN sorted last, and needs no extra pass.
    """
    lower, upper = compute_iqr_bounds(q1, q3, iqr_multiplier)
    return ChannelLimits(
        channel, q1, q3, lower, upper, max(median, lower) if median <= upper else upper
    )


def _impact_aggregates(limit: ChannelLimits) -> dict[str, Column]:
    value = F.col(limit.attribute)
    return {
        "n_null": F.count_if(value.isNull()),
        "n_nan": F.count_if(value.isNaN()),
        "n_below": F.count_if(value < limit.lower),
        "n_above": F.count_if(nan_to_null(limit.attribute) > limit.upper),
        "n_kept": F.count_if(value.between(limit.lower, limit.upper)),
    }


def _clip_channel(limit: ChannelLimits) -> Column:
    value = F.col(limit.attribute)
    return (
        F.when(value < limit.lower, limit.lower)
        .when(value > limit.upper, limit.upper)
        .otherwise(value)
    )


def _compute_validated_quantiles(
    readings: DataFrame, channels: Sequence[str], quantiles: Sequence[Quantile]
) -> dict[str, list]:
    by_channel = column_quantiles(readings, channels, quantiles)
    if empty_channels := [
        channel for channel, values in by_channel.items() if None in values
    ]:
        raise EmptyChannelError(
            f"no usable value in {', '.join(empty_channels)}: every reading is null or NaN"
        )
    return by_channel
