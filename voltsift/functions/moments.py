"""Standard deviation, skewness and kurtosis computed from power sums.

Raw power sums suffer from catastrophic cancellation. Centred on a pivot within about one standard deviation of
the mean, they are accurate and far cheaper than Spark's online moments. The formulas are SQL expression strings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statistics required to pool a summary with others.
POOLED_STATISTICS = ("avg", "max", "min", "skewness", "kurtosis", "count", "stddev")

_POWERS = (1, 2, 3, 4)


def power_sums(column: str, pivot: float) -> dict[str, Column]:
    """Return ``<column>_<name>`` aggregates of the non-null values. ``pivot`` must be finite, e.g. their median."""
    deviation = f"(`{column}` - double('{pivot!r}'))"
    power_aggs = {
        f"power{power}": F.expr(f"sum({' * '.join([deviation] * power)})")
        for power in _POWERS
    }
    basic_aggs = {
        "count": F.count(column),
        "sum": F.sum(column),
        "min": F.min(column),
        "max": F.max(column),
    }
    return {
        f"{column}_{name}": aggregate
        for name, aggregate in (basic_aggs | power_aggs).items()
    }


def statistics_from_power_sums(column: str) -> dict[str, Column]:
    """Return aggregates that compute summary statistics from :func:`power_sums` rows, which must share one pivot."""
    n = f"sum(`{column}_count`)"
    sums = [f"sum(`{column}_power{power}`)" for power in _POWERS]
    return _statistics_from_moments(
        n,
        f"min(`{column}_min`)",
        f"max(`{column}_max`)",
        f"try_divide(sum(`{column}_sum`), {n})",
        sums,
    )


def merge_partial_aggregates(names: Iterable[str]) -> list[Column]:
    """Merge partial counts, sums, minima and maxima (e.g. from :func:`power_sums`), preserving the column names."""
    return [
        {"min": F.min, "max": F.max}
        .get(name.rpartition("_")[2], F.sum)(name)
        .alias(name)
        for name in names
    ]


def pooled_statistics(prefix: str, pooled_mean: str) -> dict[str, Column]:
    """Return aggregates that pool per-group ``<prefix>_<statistic>`` columns into overall summary statistics.

    Each row's central moments are recentred on the ``pooled_mean`` column by the binomial theorem (Pébay, 2008).
    """
    delta = f"({prefix}_avg - {pooled_mean})"
    m2 = (
        f"if({prefix}_count > 1, pow({prefix}_stddev, 2) * (1 - 1 / {prefix}_count), 0)"
    )
    m3 = f"coalesce({prefix}_skewness * pow({m2}, 1.5), 0)"
    m4 = f"coalesce(({prefix}_kurtosis + 3) * pow({m2}, 2), 0)"
    shifted_moments = [
        delta,
        f"{m2} + pow({delta}, 2)",
        f"{m3} + 3 * {delta} * {m2} + pow({delta}, 3)",
        f"{m4} + 4 * {delta} * {m3} + 6 * pow({delta}, 2) * {m2} + pow({delta}, 4)",
    ]
    sums = [f"sum({prefix}_count * ({moment}))" for moment in shifted_moments]
    return _statistics_from_moments(
        f"sum({prefix}_count)",
        f"min({prefix}_min)",
        f"max({prefix}_max)",
        f"max({pooled_mean})",
        sums,
    )


def _statistics_from_moments(
    n: str, min_value: str, max_value: str, mean: str, sums: list[str]
) -> dict[str, Column]:
    a1, a2, a3, a4 = (f"({total} / {n})" for total in sums)
    variance = f"({a2} - pow({a1}, 2))"
    m3 = f"{a3} - 3 * {a1} * {a2} + 2 * pow({a1}, 3)"
    m4 = f"{a4} - 4 * {a1} * {a3} + 6 * pow({a1}, 2) * {a2} - 3 * pow({a1}, 4)"
    has_variance = f"({min_value} != {max_value} OR isnan({max_value}))"
    formulas = {
        "avg": mean,
        "max": max_value,
        "min": min_value,
        "skewness": f"if({has_variance}, try_divide({m3}, pow({variance}, 1.5)), null)",
        "kurtosis": f"if({has_variance}, try_divide({m4}, pow({variance}, 2)) - 3, null)",
        "count": n,
        "stddev": f"if({n} > 1, if({has_variance}, sqrt({variance} * {n} / ({n} - 1)), 0), null)",
    }
    return {statistic: F.expr(formula) for statistic, formula in formulas.items()}
