"""Stratified sampling and train/test splits that are deterministic across partitionings and task retries."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.functions.draws import hash_to_long, hash_to_uniform
from voltsift.operators.quantiles import MAX_GROUPS, Quantile, group_quantiles
from voltsift.schema import DAY_KEY, TARGETS

SEED = 42
SAMPLE_FRACTION = 0.1
TRAIN_FRACTION = 0.8


def is_sampled(
    keys: Sequence[str], fraction: float | Column = SAMPLE_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that selects each distinct value of ``keys`` independently with probability ``fraction``."""
    return hash_to_uniform(keys, seed) < fraction


def stratified_sample(
    df: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[Hashable, float],
    by: str = "target_binary",
    seed: int = SEED,
) -> DataFrame:
    """Sample rows using per-class fractions, dropping classes that are missing from ``fractions``.

    The filter on the largest fraction does not reference the class column, so Spark pushes it down below the join
    that adds that column.
    """
    prefilter = is_sampled(keys, max(fractions.values()), seed)
    return df.filter(
        prefilter & is_sampled(keys, _lookup_by_class(by, fractions), seed)
    )


def sample_sizes(in_sample: Column) -> dict[str, Column]:
    """Return aggregates that count a group's total and sampled readings without materializing the sample."""
    return {"n_readings": F.count("*"), "n_sampled": F.count_if(in_sample)}


def training_size(
    class_count: Column, train_fraction: float = TRAIN_FRACTION
) -> Column:
    """Return the number of rows in a class that :func:`stratified_split` assigns to the training set."""
    return F.floor(class_count * F.lit(Decimal(str(train_fraction)))).cast("bigint")


def stratified_split(
    df: DataFrame,
    keys: Sequence[str] = DAY_KEY,
    by: str = "target_binary",
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    max_groups: int = MAX_GROUPS,
) -> DataFrame:
    """Add ``class_count`` and ``is_train``, flagging exactly ``floor(train_fraction * class_count)`` rows per class.

    Each row's ``keys``, which must be unique, are hashed to a 64-bit value. Rows at or below their class's
    ``1 - train_fraction`` hash quantile form the test set, which avoids ranking or shuffling rows. ``df`` is scanned
    several times and should be materialized. Each class adds a branch to the query plan, so more than ``max_groups``
    classes raise an error.
    """
    if not 0 < train_fraction < 1:
        raise ValueError("train_fraction must lie strictly between 0 and 1")
    key_hash = hash_to_long(keys, seed)
    test_quantile = Quantile(1 - Decimal(str(train_fraction)))
    class_stats = group_quantiles(
        df.select(F.col(by).alias("group"), key_hash.alias("value")),
        [test_quantile],
        max_groups,
    )
    class_count = _lookup_by_class(
        by, {label: stats.size for label, stats in class_stats.items()}
    )
    test_threshold = _lookup_by_class(
        by, {label: stats.values[0] for label, stats in class_stats.items()}
    )
    return df.withColumns(
        {
            "class_count": class_count.cast("bigint"),
            "is_train": key_hash > test_threshold,
        }
    )


def split_balance(split_df: DataFrame, by: Sequence[str] = TARGETS) -> DataFrame:
    """Count training and test rows per class, and flag classes that are missing from the training set."""
    return split_df.groupBy(*by).agg(
        F.count("*").alias("n_days"),
        F.count_if("is_train").alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
        (F.count_if("is_train") == 0).alias("missing_from_train"),
    )


def _lookup_by_class(by: str, values: Mapping[Hashable, float]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col(by).eqNullSafe(label), value)
            for label, value in values.items()
        ],
        F.lit(None),
    )
