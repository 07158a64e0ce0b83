"""Classifier comparison: a shared train/test split, per-task feature selection and a combined leaderboard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.operators import models
from voltsift.operators.evaluation import (
    CONFUSION_COLUMNS,
    METRIC_COLUMNS,
    confusion_counts,
    model_scores,
    rank_models,
)
from voltsift.operators.features import (
    NUM_SELECTED_FEATURES,
    importance_report,
    has_missing_features,
    numeric_features,
)
from voltsift.operators.joins import stack
from voltsift.operators.models import MAX_CLASSES, DayModel, Target, TrainingSet
from voltsift.session import materialize, run_concurrently, create_small_dataframe


@dataclass(frozen=True)
class Task:
    """A prediction target and its candidate classifiers, keyed by name."""

    name: str
    target: Target
    classifiers: Mapping[str, Estimator]


class Comparison(NamedTuple):
    """The result tables of a comparison, each with a ``task`` column, and the fitted models keyed by task and name."""

    leaderboard: DataFrame
    importances: DataFrame
    split_sizes: DataFrame
    class_list: DataFrame
    models: Mapping[tuple[str, str], DayModel]

    def tables(self) -> dict[str, DataFrame]:
        return {
            name: table for name, table in self._asdict().items() if name != "models"
        }


def binary_task() -> Task:
    """Build a task with three classifiers that predict whether a day has any fault."""
    classifiers = {
        "logistic_regression": models.logistic_regression(),
        "random_forest": models.random_forest(),
        "gradient_boosted_trees": models.gradient_boosted_trees(),
    }
    return Task("binary", Target.any_fault(), classifiers)


def multiclass_task(days: DataFrame, max_classes: int = MAX_CLASSES) -> Task:
    """Build a task with three classifiers that predict a day's fault combination.

    Class labels are indexed over all of ``days``.
    """
    classifiers = {
        "logistic_regression": models.logistic_regression("multinomial"),
        "random_forest": models.random_forest(),
        "decision_tree": models.decision_tree(),
    }
    return Task("multiclass", Target.fault_combination(days, max_classes), classifiers)


def select_features(
    split: DataFrame, tasks: Sequence[Task], n_features: int = NUM_SELECTED_FEATURES
) -> DataFrame:
    """Rank each task's features by importance on the ``is_train`` rows and flag the top ones as ``selected``."""
    return stack(
        *run_concurrently(
            split.sparkSession,
            [partial(_rank_task_features, split, task, n_features) for task in tasks],
        )
    )


def compare_classifiers(
    split: DataFrame, tasks: Sequence[Task], n_features: int = NUM_SELECTED_FEATURES
) -> Comparison:
    """Select features and fit each task's classifiers on the ``is_train`` rows, then rank them on the test rows."""
    results = run_concurrently(
        split.sparkSession,
        [partial(_run_task, split, task, n_features) for task in tasks],
    )
    tables = map(stack, *[result.tables().values() for result in results])
    return Comparison(
        *tables,
        {key: model for result in results for key, model in result.models.items()},
    )


def best_model_confusion(leaderboard: DataFrame) -> DataFrame:
    """Return the confusion matrix of each task's best model, one row per cell."""
    return leaderboard.filter(F.col("rank") == 1).select(
        "task", "model", F.inline("confusion")
    )


def _rank_task_features(split: DataFrame, task: Task, n_features: int) -> DataFrame:
    importances = models.feature_importances(
        split.filter("is_train"), task.target, numeric_features(split)
    )
    return importance_report(split.sparkSession, importances, n_features).select(
        F.lit(task.name).alias("task"), "*"
    )


def _run_task(split: DataFrame, task: Task, n_features: int) -> Comparison:
    spark = split.sparkSession
    ranking = _rank_task_features(split, task, n_features)
    selected = [row.attribute for row in ranking.filter("selected").collect()]
    training = TrainingSet.build(split.filter("is_train"), task.target, selected)
    test = split.filter("NOT is_train")
    jobs = [
        partial(_fit_and_evaluate, training, test, *item)
        for item in task.classifiers.items()
    ]
    fitted_models, confusion_dfs = zip(*run_concurrently(spark, jobs), strict=True)
    class_rows = [
        (task.name, label, index) for index, label in enumerate(task.target.classes)
    ]

    is_train = F.col("is_train")
    is_skipped = has_missing_features(selected)
    conditions = [is_train, ~is_train, is_train & is_skipped, ~is_train & is_skipped]
    n_train, n_test, *n_skipped = split.agg(*map(F.count_if, conditions)).collect()[0]
    return Comparison(
        _build_leaderboard(task, stack(*confusion_dfs), n_train, n_test),
        ranking,
        create_small_dataframe(
            spark,
            [(task.name, n_train, n_test, *n_skipped)],
            "task string, n_train bigint, n_test bigint, n_train_skipped bigint, n_test_skipped bigint",
        ),
        create_small_dataframe(
            spark, class_rows, "task string, label string, label_index int"
        ).coalesce(1),
        {
            (task.name, name): model
            for name, model in zip(task.classifiers, fitted_models, strict=True)
        },
    )


def _fit_and_evaluate(
    training: TrainingSet, test: DataFrame, name: str, classifier: Estimator
) -> tuple[DayModel, DataFrame]:
    model = training.fit(classifier)
    scored = model.predict_class(test).withColumn(
        "true_label", F.col(training.target.column).cast("string")
    )
    # Materialize the predictions, or inference runs twice per row: once in the filter and once in the aggregation.
    predictions = materialize(scored.select("true_label", "prediction"))
    return model, materialize(
        confusion_counts(predictions).withColumn("model", F.lit(name))
    )


def _build_leaderboard(
    task: Task, confusion: DataFrame, n_train: int, n_test: int
) -> DataFrame:
    """Return one ranked row per classifier, with metrics of zero if no test day could be scored."""
    candidates = create_small_dataframe(
        confusion.sparkSession,
        [(task.name, name, n_train, n_test) for name in task.classifiers],
        "task string, model string, n_train bigint, n_test bigint",
    )
    cell = F.when(F.isnotnull("n"), F.struct(*CONFUSION_COLUMNS))
    matrices = (
        candidates.join(confusion, "model", "left")
        .groupBy(*candidates.columns)
        .agg(F.sort_array(F.collect_list(cell)).alias("confusion"))
    )
    scores = model_scores(confusion, ["model"]).select("model", *METRIC_COLUMNS)
    scored = (
        matrices.join(scores, "model", "left")
        .select(*matrices.columns, *METRIC_COLUMNS)
        .fillna(0.0, list(METRIC_COLUMNS))
    )
    return rank_models(scored, ["task"])
