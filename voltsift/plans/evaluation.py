"""Jobs that evaluate stored predictions against ground-truth labels. Days missing either one are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltsift.operators import evaluation
from voltsift.sources.inputs import InputFolder

_TASK_KEY = ("run_id", "task")
_MODEL_KEY = (*_TASK_KEY, "model")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix counts for every model in every run."""
    return evaluation.confusion_counts(
        InputFolder(spark, data_dir).scored_days(), _MODEL_KEY
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for every model in every run."""
    return evaluation.class_metrics(confusion_counts(spark, data_dir), _MODEL_KEY)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for every model in every run."""
    return _compute_model_scores(spark, data_dir).select(
        *_MODEL_KEY, "n_scored", "accuracy", "precision", "recall", "f1"
    )


def matthews_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Matthews correlation per model and run, which always predicting one class cannot inflate."""
    return _compute_model_scores(spark, data_dir).select(
        *_MODEL_KEY, "n_scored", "n_correct", "mcc"
    )


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models of each run and task by weighted F1, then by Matthews correlation."""
    return evaluation.rank_models(
        _compute_model_scores(spark, data_dir).select(*_MODEL_KEY, "f1", "mcc"),
        _TASK_KEY,
    )


def best_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix counts of the best model for each run and task."""
    return evaluation.best_model_confusion(confusion_counts(spark, data_dir), _TASK_KEY)


def accuracy_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy per metering point across all runs, to find the points it misclassifies."""
    return evaluation.accuracy_by(
        InputFolder(spark, data_dir).scored_days(), ["task", "model", "eic"]
    )


def _compute_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_scores(confusion_counts(spark, data_dir), _MODEL_KEY)
