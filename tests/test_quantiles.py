"""Tests for histogram-based quantiles, using a full sort as the reference."""

import math
import random
import sys
from bisect import bisect_left, bisect_right
from fractions import Fraction

import pytest

from tests.building import INF, NAN, make_df
from voltsift.operators.quantiles import (
    MAX_GROUPS,
    Quantile,
    column_quantiles,
    group_quantiles,
)

PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
DISTRIBUTIONS = {
    "rounded": lambda rng: round(rng.gauss(1, 0.01), 4),
    "continuous": lambda rng: rng.gauss(0, 1),
    "last_bits_only": lambda rng: 1 + rng.randrange(500) * sys.float_info.epsilon,
    "every_magnitude": lambda rng: rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 308),
    "subnormal": lambda rng: rng.randrange(-200, 200) * 5e-324,
    "mostly_one_value": lambda rng: rng.choice([0.3, 0.3, 0.3 + rng.gauss(0, 1e-9)]),
    "extremes": lambda rng: rng.choice(
        [-INF, -sys.float_info.max, -0.0, 0.0, sys.float_info.max, INF]
    ),
}


def reference_quantile(values, probability):
    return sorted(values)[
        max(math.ceil(Fraction(str(probability)) * len(values)), 1) - 1
    ]


@pytest.fixture(scope="module")
def columns():
    rng = random.Random(1)
    return {
        name: [sampler(rng) for _ in range(3000)]
        for name, sampler in DISTRIBUTIONS.items()
    }


@pytest.fixture
def table(spark, columns):
    missing_value_rows = [[None] * len(columns), [NAN] * len(columns)] * 400
    return make_df(
        spark,
        dict.fromkeys(columns, "double"),
        [*zip(*columns.values()), *missing_value_rows],
    )


def test_exact_quantiles_match_full_sort(table, columns):
    actual = column_quantiles(
        table, list(columns), [Quantile(p) for p in PROBABILITIES]
    )
    assert actual == {
        name: [reference_quantile(values, p) for p in PROBABILITIES]
        for name, values in columns.items()
    }


def test_approximate_quantiles_are_input_values_within_rank_error_and_partition_independent(
    table, columns
):
    quantiles = [Quantile(p, rank_error=0.01) for p in PROBABILITIES]
    actual = column_quantiles(table, list(columns), quantiles)
    assert column_quantiles(table.repartition(13), list(columns), quantiles) == actual
    for name, values in columns.items():
        sorted_values = sorted(values)
        for p, value in zip(PROBABILITIES, actual[name], strict=True):
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            assert min_rank <= max_rank
            assert min_rank - 31 <= p * len(sorted_values) <= max_rank + 31


def test_with_nan_treats_nan_as_largest_value(spark):
    df = make_df(
        spark,
        {"x": "double", "y": "double"},
        [(1.0, NAN), (2.0, None), (NAN, None), (NAN, None)],
    )
    quantiles = [
        Quantile(0.5),
        Quantile(0.5, with_nan=True),
        Quantile(0.75, with_nan=True),
    ]
    actual = column_quantiles(df, ["x", "y"], quantiles)
    assert str(actual) == str({"x": [1.0, 2.0, NAN], "y": [None, NAN, NAN]})


def test_group_quantiles_preserves_int64_precision_and_null_group(spark):
    groups = {
        "wide": [-(2**63), -1, 0, 2**63 - 1],
        None: [2**62 + i for i in range(100)],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, {"group": "string", "value": "bigint"}, pairs)
    actual = group_quantiles(df, [Quantile(p) for p in PROBABILITIES])
    assert actual == {
        key: (len(values), [reference_quantile(values, p) for p in PROBABILITIES])
        for key, values in groups.items()
    }


def test_group_quantiles_raises_above_max_groups(spark):
    with pytest.raises(ValueError, match="at most"):
        group_quantiles(
            spark.range(MAX_GROUPS + 1).selectExpr("id AS group", "id AS value"),
            [Quantile(0.5)],
        )
