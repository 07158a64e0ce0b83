"""Group k-fold cross-validation by metering point, so that no model scores a point it was trained on."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.functions.draws import hash_to_long
from voltsift.operators.features import has_missing_features, numeric_features
from voltsift.operators.joins import materialize_lookup, null_safe_join, stack
from voltsift.operators.models import NoTrainingRowsError, Target, fit_model
from voltsift.operators.ordering import with_row_number
from voltsift.operators.sampling import SEED
from voltsift.schema import DAY_KEY
from voltsift.session import materialize, run_concurrently

NUM_FOLDS = 5


def assign_folds(
    days: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column.

    Metering points are assigned round-robin in seeded hash order, so fold sizes differ by at most one point.
    """
    meters = with_row_number(
        days.select("eic").distinct(),
        [hash_to_long(["eic"], seed), "eic"],
        "place",
        first=0,
    )
    assignments = meters.select(
        "eic", (F.col("place") % folds + 1).cast("int").alias("fold")
    )
    return null_safe_join(days, materialize_lookup(assignments), ["eic"])


def score_out_of_fold(
    days: DataFrame, classifier: Estimator, folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each day's key, binary target, ``fold`` and out-of-fold fault ``probability``.

    The probability is null if the day is ``skipped`` for a missing feature, or the other folds have no usable rows.
    """
    features = numeric_features(days)
    days_with_fold = assign_folds(days, folds)

    def score_fold(fold: int) -> DataFrame:
        test = days_with_fold.filter(F.col("fold") == fold)
        train = days_with_fold.filter(F.col("fold") != fold)
        try:
            scored = fit_model(
                train, Target.any_fault(), features, classifier.copy()
            ).predict_fault(test)
        except NoTrainingRowsError:
            scored = test.withColumns(
                {
                    "skipped": has_missing_features(features),
                    "probability": F.lit(None).cast("double"),
                }
            )
        return materialize(
            scored.select(*DAY_KEY, "target_binary", "fold", "skipped", "probability")
        )

    return stack(
        *run_concurrently(
            days.sparkSession,
            [partial(score_fold, fold) for fold in range(1, folds + 1)],
        )
    )


def rank_suspected_faults(scored: DataFrame) -> DataFrame:
    """Add ``inspection_rank``, ranking days labelled healthy but predicted faulty by descending probability."""
    is_suspected_fault = F.coalesce(
        (F.col("target_binary") == 0) & (F.col("probability") > 0.5), F.lit(False)
    )
    ranked = with_row_number(
        scored.filter(is_suspected_fault),
        [F.desc("probability"), *DAY_KEY],
        "inspection_rank",
    )
    return stack(ranked, scored.filter(~is_suspected_fault))
