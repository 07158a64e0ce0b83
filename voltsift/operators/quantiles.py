"""Exact quantiles, or approximate ones with bounded rank error, without sorting or collecting the values.

Each pass buckets the values by their leading bits, which aggregates map-side into a small histogram. The bucket
containing a target rank is refined in the next pass, until it holds one distinct value or its min or max is within
the rank tolerance. Meter readings with four or five significant digits need one pass, and arbitrary doubles at most
four. Unlike a quantile sketch, the result does not depend on row order or partitioning.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

MAX_GROUPS = 256

# The first pass resolves five-digit doubles. Integer inputs are hashes that fill every bucket, so they use fewer bits.
_FIRST_DOUBLE_BITS, _FIRST_LONG_BITS = 15, 10
_BITS_PER_PASS = 17
_DOUBLE_BITS, _LONG_BITS = 53, 64


@dataclass(frozen=True)
class Quantile:
    """The ``ceil(share * n)``-th smallest of n values, or an observed value within ``rank_error * n`` ranks of it.

    Nulls are ignored. NaN is included only with ``with_nan``, and then sorts above every number.
    """

    share: float | Decimal
    rank_error: float = 0.0
    with_nan: bool = False


class GroupQuantiles(NamedTuple):
    """A group's non-null count, and one value per requested quantile (None if there are no eligible values)."""

    size: int
    values: list


class _QuantileSearch(NamedTuple):
    group: Hashable
    index: int
    rank: int
    slack: int


def column_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[Quantile]
) -> dict[str, list]:
    """Compute quantiles for several numeric columns in shared passes over the data."""
    values_df = df.select(
        F.posexplode(F.array(*columns).cast("array<double>")).alias("group", "value")
    )
    results = group_quantiles(values_df, quantiles, max_groups=len(columns))
    return {
        column: results[group].values if group in results else [None] * len(quantiles)
        for group, column in enumerate(columns)
    }


def group_quantiles(
    values_df: DataFrame, quantiles: Sequence[Quantile], max_groups: int = MAX_GROUPS
) -> dict[Hashable, GroupQuantiles]:
    """Compute quantiles of the double or bigint column ``value`` per ``group``, for a few groups of any size.

    Results are collected to the driver, so as a safeguard more than ``max_groups`` groups raise ``ValueError``.
    """
    values_df = values_df.filter(F.isnotnull("value"))
    bits = _FIRST_LONG_BITS if _has_integer_values(values_df) else _FIRST_DOUBLE_BITS
    coarse_buckets = _find_coarse_buckets(values_df, quantiles, bits, max_groups)
    results = {
        row.group: GroupQuantiles(row.size, [None] * len(quantiles))
        for row in coarse_buckets
    }
    search_buckets = {
        _QuantileSearch(row.group, row.quantile, row.rank, row.slack): row
        for row in coarse_buckets
    }
    while True:
        unresolved = {}
        for search, bucket in search_buckets.items():
            low_error = search.rank - bucket.before - 1
            high_error = bucket.before + bucket.n - search.rank
            if bucket.is_flat or min(low_error, high_error) <= search.slack:
                results[search.group].values[search.index] = (
                    bucket.low if low_error <= high_error else bucket.high
                )
            else:
                unresolved[search] = bucket
        if not unresolved:
            return results
        use_full_precision = (
            max(bucket.n for bucket in unresolved.values()) <= 2**_BITS_PER_PASS
        )
        bits = _LONG_BITS if use_full_precision else bits + _BITS_PER_PASS
        search_buckets = _refine_buckets(values_df, unresolved, bits)


def _find_coarse_buckets(
    values_df: DataFrame, quantiles: Sequence[Quantile], bits: int, max_groups: int
) -> list[Row]:
    """Return the target rank and the coarse bucket containing it for each group and quantile."""
    group_window = Window.partitionBy("group")
    buckets = _histogram(
        values_df.withColumn("offset", F.lit(0)), bits, ["group"]
    ).withColumns(
        {
            "size": F.sum("n").over(group_window),
            "numbers": F.sum(F.when(~F.isnan("low"), F.col("n"))).over(group_window),
        }
    )
    targets = []
    for index, quantile in enumerate(quantiles):
        value_count = F.col("size" if quantile.with_nan else "numbers")
        rank = F.greatest(
            F.ceil(value_count * F.lit(Decimal(str(quantile.share)))).cast("bigint"),
            F.lit(1),
        )
        tolerance = F.floor(value_count * quantile.rank_error)
        targets.append(F.struct(F.lit(index), F.when(value_count > 0, rank), tolerance))
    candidates = buckets.select(
        "*", F.inline(F.array(*targets)).alias("quantile", "rank", "slack")
    )
    max_rows = max_groups * len(quantiles)
    rows = candidates.filter(_contains_rank(F.col("rank"))).take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"quantiles can be found for at most {max_groups} groups at once; raise max_groups"
        )
    return rows


def _refine_buckets(
    values_df: DataFrame, search_buckets: dict[_QuantileSearch, Row], bits: int
) -> dict[_QuantileSearch, Row]:
    """Subdivide each search's bucket and return the sub-bucket containing its target rank."""
    offsets, conditions = [], []
    for search, bucket in search_buckets.items():
        in_group = F.col("group").eqNullSafe(search.group)
        offsets.append(
            F.when(
                in_group & F.col("value").between(bucket.low, bucket.high),
                bucket.before,
            )
        )
        conditions.append(in_group & _contains_rank(F.lit(search.rank)))
    candidates = values_df.withColumn("offset", F.coalesce(*offsets)).filter(
        F.isnotnull("offset")
    )
    sub_buckets = (
        _histogram(candidates, bits, ["group", "offset"])
        .filter(reduce(operator.or_, conditions))
        .collect()
    )
    return {
        search: next(
            b
            for b in sub_buckets
            if b.group == search.group and b.before < search.rank <= b.before + b.n
        )
        for search in search_buckets
    }


def _has_integer_values(values_df: DataFrame) -> bool:
    return isinstance(values_df.schema["value"].dataType, LongType)


def _contains_rank(rank: Column) -> Column:
    return (F.col("before") < rank) & (rank <= F.col("before") + F.col("n"))


def _histogram(
    values_df: DataFrame, bits: int, partition_cols: Sequence[str]
) -> DataFrame:
    """Compute each bucket's count, min, max and the number of values preceding it in its group."""
    buckets = values_df.groupBy(
        "group", "offset", _bucket_key(values_df, bits).alias("bucket")
    ).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_count = F.col("offset") + F.sum("n").over(running_window) - F.col("n")
    return buckets.withColumns(
        {"before": preceding_count, "is_flat": F.col("low") == F.col("high")}
    )


def _bucket_key(values_df: DataFrame, bits: int) -> Column:
    """Return a bucket key that is monotonically non-decreasing in ``value``."""
    value = F.col("value")
    if _has_integer_values(values_df):
        return F.shiftright(value, max(_LONG_BITS - bits, 0))
    if bits >= _DOUBLE_BITS:
        return value
    # Veltkamp splitting rounds a double to its leading bits. Scaling down first prevents overflow;
    # infinities and NaN produce NaN and are restored by nanvl. Multiplying by pi repopulates the zeroed
    # low bits, which Spark's fast aggregation hash map uses to assign keys to slots.
    scaled = value * 2.0**-_DOUBLE_BITS
    split_product = scaled * (2.0 ** (_DOUBLE_BITS - bits) + 1)
    return F.nanvl((split_product - (split_product - scaled)) * math.pi, value)
