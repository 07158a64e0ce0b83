"""Jobs that train a single classifier on the archived days.

The holdout jobs return every archived day with ``is_train`` and ``skipped`` flags. Only test days with no missing
features get a prediction.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from voltsift.operators import models
from voltsift.operators.features import has_missing_features, numeric_features
from voltsift.operators.models import DayModel, Target
from voltsift.operators.sampling import stratified_split
from voltsift.plans.daily import store_daily_profiles
from voltsift.schema import DAY_KEY, TARGETS
from voltsift.session import run_concurrently
from voltsift.sources.inputs import InputFolder
from voltsift.sources.model_store import ModelStore
from voltsift.sources.tables import OutputFolder

FOREST_FOLDER = "fault_forest"


def binary_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fault probabilities for the holdout days with logistic regression."""
    return _score_binary_holdout(spark, data_dir, models.logistic_regression())


def binary_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fault probabilities for the holdout days with a random forest."""
    return _score_binary_holdout(spark, data_dir, models.random_forest())


def binary_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fault probabilities for the holdout days with gradient-boosted trees."""
    return _score_binary_holdout(spark, data_dir, models.gradient_boosted_trees())


def multiclass_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fault combinations for the holdout days with multinomial logistic regression."""
    return _score_multiclass_holdout(
        spark, data_dir, models.logistic_regression("multinomial")
    )


def multiclass_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fault combinations for the holdout days with a random forest."""
    return _score_multiclass_holdout(spark, data_dir, models.random_forest())


def multiclass_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fault combinations for the holdout days with a decision tree."""
    return _score_multiclass_holdout(spark, data_dir, models.decision_tree())


def binary_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the full archive and return each feature's effect on the log-odds of a fault."""
    days = InputFolder(spark, data_dir).day_archive()
    return models.logistic_coefficients(days, numeric_features(days))


def score_new_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each complete day of the stored readings with a random forest trained on the archive.

    Saves the model to ``fault_forest`` and reloads it for scoring. Writes the predictions and the reported fault
    flags to ``day_verdicts``.
    """
    inputs = InputFolder(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    archive = inputs.day_archive()
    store = ModelStore(spark, outputs.location(FOREST_FOLDER))
    _, days = run_concurrently(
        spark,
        [
            lambda: store.save(fit_fault_forest(archive)),
            lambda: store_daily_profiles(inputs, outputs),
        ],
    )
    scored = store.load().predict_fault(days)
    predictions = scored.select(
        *DAY_KEY, "n_samples", "target_binary", "probability", "prediction"
    )
    return outputs.write("day_verdicts", predictions)


def fit_fault_forest(days: DataFrame) -> DayModel:
    """Fit the production random forest on all given days, using all features."""
    return models.fit_model(
        days, Target.any_fault(), numeric_features(days), models.random_forest()
    )


def _score_binary_holdout(
    spark: SparkSession, data_dir: str, classifier: Estimator
) -> DataFrame:
    days = InputFolder(spark, data_dir).day_archive()
    scored = _score_holdout(
        days, Target.any_fault(), classifier, DayModel.predict_fault
    )
    return scored.select(
        *DAY_KEY, "target_binary", "is_train", "skipped", "probability", "prediction"
    )


def _score_multiclass_holdout(
    spark: SparkSession, data_dir: str, classifier: Estimator
) -> DataFrame:
    days = InputFolder(spark, data_dir).day_archive()
    scored = _score_holdout(
        days, Target.fault_combination(days), classifier, DayModel.predict_class
    )
    return scored.select(*DAY_KEY, *TARGETS, "is_train", "skipped", "prediction")


def _score_holdout(
    days: DataFrame,
    target: Target,
    classifier: Estimator,
    predict: Callable[[DayModel, DataFrame], DataFrame],
) -> DataFrame:
    features = numeric_features(days)
    split = stratified_split(days)
    train = split.filter("is_train")
    scored = predict(
        models.fit_model(train, target, features, classifier),
        split.filter("NOT is_train"),
    )
    return scored.unionByName(
        train.withColumn("skipped", has_missing_features(features)),
        allowMissingColumns=True,
    )
