"""Selection, assembly, correlation analysis and ranking of daily features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from voltsift.operators.profiling import top_n_rows
from voltsift.schema import DAY_KEY, TARGETS
from voltsift.session import create_small_dataframe

NUM_SELECTED_FEATURES = 20
NUM_TOP_CORRELATIONS = 20

NON_FEATURE_COLUMNS = (*DAY_KEY, *TARGETS, "target_multiclass_index", "class_count")

# Round correlations to this many decimals before ranking, so that floating-point summation order cannot break ties.
_RANKING_DECIMALS = 9


def numeric_features(
    days: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the numeric column names in schema order, excluding keys and targets by default."""
    numeric_columns = [
        field.name for field in days.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_columns if name not in exclude]


def has_missing_features(features: Sequence[str]) -> Column:
    """Check whether any feature is null or NaN, which excludes the row from training and scoring."""
    return F.expr(
        " OR ".join(f"isnull(`{name}`) OR isnan(`{name}`)" for name in features)
    )


def assemble_features(days: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with missing features and assemble the feature values into a ``features`` array column."""
    return days.filter(~has_missing_features(features)).withColumn(
        "features", F.array(*features).cast("array<double>")
    )


def correlation_matrix(days: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of features, ignoring rows with any missing feature.

    Diagonal entries are 1. Off-diagonal entries are null if either feature is constant.
    """
    matrix = _pearson_matrix(assemble_features(days, features), features)
    cells = [
        (
            feature_1,
            feature_2,
            None if math.isnan(matrix[i, j]) else float(matrix[i, j]),
        )
        for (i, feature_1), (j, feature_2) in product(enumerate(features), repeat=2)
    ]
    return create_small_dataframe(
        days.sparkSession,
        cells,
        "attribute_1 string, attribute_2 string, correlation double",
    )


def top_correlations(
    days: DataFrame, features: Sequence[str], k: int = NUM_TOP_CORRELATIONS
) -> DataFrame:
    """Return the top ``k`` pairs of distinct features by absolute correlation, each pair in ``features`` order."""
    order = F.lit(list(features))
    pairs = (
        correlation_matrix(days, features)
        .filter(
            F.array_position(order, F.col("attribute_1"))
            < F.array_position(order, F.col("attribute_2"))
        )
        .withColumn("abs_correlation", F.abs("correlation"))
    )
    sort_key = F.round("abs_correlation", _RANKING_DECIMALS).desc_nulls_last()
    return top_n_rows(pairs, k, [sort_key, F.asc("attribute_1"), F.asc("attribute_2")])


def importance_report(
    spark: SparkSession,
    importances: Mapping[str, float],
    k: int = NUM_SELECTED_FEATURES,
) -> DataFrame:
    """Rank features by importance and flag the top ``k`` as ``selected``."""
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank, rank <= k)
        for rank, name in enumerate(ranked, 1)
    ]
    return create_small_dataframe(
        spark, rows, "attribute string, importance double, rank int, selected boolean"
    )


def _pearson_matrix(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute the Pearson correlation matrix in two passes.

    The first pass finds the means and the constant features, and the second sums the products of deviations. Both
    group by feature rather than aggregating hundreds of columns, which keeps them within whole-stage codegen.
    """
    values = df.select(F.posexplode("features"))
    deviations = {
        index: f"(`{features[index]}` - double('{mean!r}')) / double('{high - low!r}') AS d{index}"
        for index, low, mean, high in values.groupBy("pos")
        .agg(F.min("col"), F.avg("col"), F.max("col"))
        .collect()
        if 0 < high - low < math.inf
    }
    matrix = np.full((len(features), len(features)), np.nan)
    if non_constant_indices := sorted(deviations):
        centred = df.selectExpr(*[deviations[index] for index in non_constant_indices])
        by_feature = centred.select(
            "*", F.posexplode(F.array(*centred.columns))
        ).groupBy("pos")
        sums = by_feature.agg(
            *[F.expr(f"sum(col * {other})") for other in centred.columns]
        ).collect()
        gram = np.array([row[1:] for row in sorted(sums)])
        norms = np.sqrt(np.diag(gram))
        matrix[np.ix_(non_constant_indices, non_constant_indices)] = (
            (gram + gram.T) / 2 / np.outer(norms, norms)
        )
    np.fill_diagonal(matrix, 1.0)
    return matrix.clip(-1.0, 1.0)
