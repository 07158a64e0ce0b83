"""Classification metrics for any number of models at once.

Predictions are scanned once to build confusion counts, from which the metrics are derived. ``by`` names the columns
that identify a model, such as run, task and model name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltsift.operators.joins import null_safe_join

CONFUSION_COLUMNS = ("true_label", "prediction", "n")
METRIC_COLUMNS = ("accuracy", "precision", "recall", "f1", "mcc")

# Round scores to this many decimals before ranking, so that floating-point summation order cannot break ties.
_RANKING_DECIMALS = 9


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-zero cells of each confusion matrix, ignoring rows with a null label or prediction."""
    return (
        _filter_valid_predictions(predictions)
        .groupBy(*by, "true_label", "prediction")
        .agg(F.count("*").alias("n"))
    )


def accuracy_by(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact-match accuracy per group."""
    n_scored = F.count("*")
    n_correct = F.count_if(F.col("true_label") == F.col("prediction"))
    return (
        _filter_valid_predictions(predictions)
        .groupBy(*by)
        .agg(
            n_scored.alias("n_scored"),
            n_correct.alias("n_correct"),
            (n_correct / n_scored).alias("accuracy"),
        )
    )


def class_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for every class that occurs as a label or as a prediction."""
    unpivot_expr = F.expr(
        """stack(2, true_label, n,  0L, if(true_label = prediction, n, 0L),
                    prediction, 0L, n,  0L)"""
    )
    count_columns = ("n_true", "n_predicted", "n_correct")
    class_counts = (
        confusion.select(*by, unpivot_expr.alias("class_label", *count_columns))
        .groupBy(*by, "class_label")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    n_true, n_predicted, n_correct = map(F.col, count_columns)
    return class_counts.withColumns(
        {
            "precision": _safe_divide(n_correct, n_predicted),
            "recall": _safe_divide(n_correct, n_true),
            "f1": _safe_divide(2 * n_correct, n_true + n_predicted),
        }
    )


def model_scores(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, support-weighted precision, recall and F1, and the Matthews correlation coefficient (MCC).

    MCC uses Gorodkin's multiclass formula. Counts are cast to decimal because it subtracts nearly equal products
    that can overflow 64 bits.
    """
    n_true, n_predicted, n_correct = (
        F.col(name).cast("decimal(19)")
        for name in ("n_true", "n_predicted", "n_correct")
    )
    total = F.sum(n_true)
    covariance = (F.sum(n_correct) * total - F.sum(n_true * n_predicted)).cast("double")
    variance_true, variance_predicted = (
        (total * total - F.sum(n * n)).cast("double") for n in (n_true, n_predicted)
    )
    mcc = _safe_divide(covariance, F.sqrt(variance_true * variance_predicted))
    n_scored = F.sum("n_true")
    scores = (
        class_metrics(confusion, by)
        .groupBy(*by)
        .agg(
            n_scored.alias("n_scored"),
            F.sum("n_correct").alias("n_correct"),
            _safe_divide(F.sum("n_correct"), n_scored).alias("accuracy"),
            *[
                _safe_divide(F.sum(F.col(name) * F.col("n_true")), n_scored).alias(name)
                for name in ("precision", "recall", "f1")
            ],
            F.least(F.greatest(mcc, F.lit(-1.0)), F.lit(1.0)).alias("mcc"),
        )
    )
    return scores.filter(F.col("n_scored") > 0)


def rank_models(scores: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Rank the models within each group by descending F1, then descending MCC, then name."""
    sort_keys = [F.round(name, _RANKING_DECIMALS).desc() for name in ("f1", "mcc")]
    return scores.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*group_columns).orderBy(*sort_keys, "model")
        ),
    )


def best_model_confusion(
    confusion: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return the confusion matrix cells of the best model in each group."""
    model_keys = [*group_columns, "model"]
    best_models = rank_models(
        model_scores(confusion, model_keys), group_columns
    ).filter(F.col("rank") == 1)
    # A semi join would be pushed below the aggregation, where it would scan and shuffle the raw predictions.
    return null_safe_join(
        confusion, best_models.select(*model_keys), model_keys, "inner"
    )


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.isnotnull("true_label") & F.isnotnull("prediction"))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
