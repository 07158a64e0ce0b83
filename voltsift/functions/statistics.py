"""Missing-value checks and per-channel summary statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(column: str) -> Column:
    """Return true if the value is null or NaN."""
    return F.isnull(column) | F.isnan(column)


def nan_to_null(column: str) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.nanvl(column, F.lit(None))


def channel_statistics(column: Column | str) -> dict[str, Column]:
    """Return mergeable aggregates of a column's non-null values. Spark computes only those that are selected.

    Uses population skewness and population excess kurtosis. Merging partial aggregates of a constant column leaves
    rounding error that looks like variance, so constant columns are detected by comparing min and max.
    """
    min_value = F.min(column)
    max_value = F.max(column)
    count = F.count(column)
    has_variance = (min_value != max_value) | F.isnan(max_value)
    return {
        "count": count,
        "avg": F.avg(column),
        "min": min_value,
        "max": max_value,
        "stddev": F.when(has_variance, F.stddev_samp(column)).when(count > 1, 0.0),
        "skewness": F.when(has_variance, F.skewness(column)),
        "kurtosis": F.when(has_variance, F.kurtosis(column)),
    }
