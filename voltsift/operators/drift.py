"""Per-channel distribution drift between stored and new readings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.operators.cleaning import compute_iqr_bounds
from voltsift.operators.ordering import with_prefix_sums
from voltsift.schema import CHANNELS
from voltsift.session import materialize, create_small_dataframe

_SIDES = ("stored", "new")
_REPORT_SCHEMA = "attribute string, n_stored bigint, n_new bigint, ks_distance double, stored_outside double, new_outside double"


def channel_drift(
    stored: DataFrame, new: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance and each dataset's outlier rate per channel.

    Outliers are values outside the IQR bounds of ``stored``. Nulls and NaNs are ignored, and only counts are reported
    for a channel that is empty in one of the datasets. Each dataset is scanned once to build value counts; both
    empirical CDFs are cumulative sums over those counts.
    """
    counts = materialize(_value_counts(stored, new, channels))
    totals = {
        row.place: row
        for row in counts.groupBy("place")
        .agg(*[F.sum(s).alias(s) for s in _SIDES])
        .collect()
    }
    sizes = {
        side: [totals[i][side] if i in totals else 0 for i in range(len(channels))]
        for side in _SIDES
    }

    def cumulative_count(side: str) -> Column:
        return (
            F.col(f"{side}_before")
            + F.col(side)
            - _lookup_by_channel(list(accumulate(sizes[side], initial=0)))
        )

    def quartile(q: int) -> Column:
        return F.min(
            F.when(
                4 * cumulative_count("stored")
                >= q * _lookup_by_channel(sizes["stored"]),
                F.col("value"),
            )
        )

    prefix_sums = with_prefix_sums(
        counts, ["place", "value"], {f"{side}_before": F.col(side) for side in _SIDES}
    )
    stored_cdf, new_cdf = (
        F.try_divide(cumulative_count(side), _lookup_by_channel(sizes[side]))
        for side in _SIDES
    )
    stats = (
        prefix_sums.groupBy("place")
        .agg(F.max(F.abs(stored_cdf - new_cdf)), quartile(1), quartile(3))
        .collect()
    )
    distances, is_outlier = {}, F.lit(False)
    for index, distance, q1, q3 in stats:
        distances[index], (lower, upper) = distance, compute_iqr_bounds(q1, q3)
        is_below = F.col("value") < (-math.inf if math.isnan(lower) else lower)
        is_outlier |= (F.col("place") == index) & (is_below | (F.col("value") > upper))
    outlier_counts = {
        index: n_outliers
        for index, *n_outliers in counts.filter(is_outlier)
        .groupBy("place")
        .sum(*_SIDES)
        .collect()
    }

    report = []
    for index, (channel, *sample_sizes) in enumerate(
        zip(channels, *sizes.values(), strict=True)
    ):
        outlier_rates = [
            n / size if all(sample_sizes) else None
            for n, size in zip(
                outlier_counts.get(index, (0, 0)), sample_sizes, strict=True
            )
        ]
        report.append((channel, *sample_sizes, distances.get(index), *outlier_rates))
    return create_small_dataframe(stored.sparkSession, report, _REPORT_SCHEMA)


def _value_counts(
    stored: DataFrame, new: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each value per channel in both datasets. ``place`` is the channel index."""
    values = F.posexplode(F.array(*channels)).alias("place", "value")
    combined = stored.select(values, F.lit("stored").alias("side")).union(
        new.select(values, F.lit("new"))
    )
    valid_values = combined.filter("value IS NOT NULL AND NOT isnan(value)")
    return valid_values.groupBy("place", "value").agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in _SIDES]
    )


def _lookup_by_channel(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")[F.col("place")]
