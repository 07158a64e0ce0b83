"""Tests for classification metrics against hand-computed values and MLlib's evaluator."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tests.building import make_df
from tests.comparing import collect_records, rows
from voltsift.operators import evaluation
from voltsift.operators.evaluation import METRIC_COLUMNS

CONFUSION_SCHEMA = {"true_label": "string", "prediction": "string", "n": "bigint"}


def make_confusion_df(spark, matrix, scale=1):
    cells = [
        (str(i), str(j), n * scale)
        for i, row in enumerate(matrix)
        for j, n in enumerate(row)
        if n
    ]
    return make_df(spark, CONFUSION_SCHEMA, cells)


@pytest.mark.parametrize("times", [1, 10**15])
@pytest.mark.parametrize(
    "matrix, expected",
    [
        ([[5, 1], [2, 2]], (0.7, 0.695238, 0.7, 0.690110, 0.356348)),
        ([[4, 1, 0], [1, 2, 0], [1, 1, 0]], (0.6, 0.483333, 0.6, 0.535065, 0.329956)),
        ([[8, 0], [2, 0]], (0.8, 0.64, 0.8, 0.711111, 0.0)),
        ([[0, 3], [7, 0]], (0.0, 0.0, 0.0, 0.0, -1.0)),
    ],
)
def test_scores_match_hand_computed_values_at_any_scale(spark, matrix, expected, times):
    (actual,) = rows(
        evaluation.model_scores(make_confusion_df(spark, matrix, times)).select(
            *METRIC_COLUMNS
        )
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_mcc_is_accurate_under_extreme_class_imbalance(spark):
    (scores,) = collect_records(
        evaluation.model_scores(make_confusion_df(spark, [[10**17, 1], [1, 3]]))
    )
    assert scores["mcc"] == pytest.approx(0.75, rel=1e-12)


def test_empty_predictions_return_no_scores(spark):
    assert rows(evaluation.model_scores(make_confusion_df(spark, []))) == []


def test_scores_match_mllib(spark):
    predictions_df = spark.range(500).selectExpr(
        "double(id % 4) AS true_label", "double(id * id % 7 % 5) AS prediction"
    )
    (scores,) = collect_records(
        evaluation.model_scores(evaluation.confusion_counts(predictions_df))
    )
    for metric, mllib_metric in {
        "accuracy": "accuracy",
        "precision": "weightedPrecision",
        "f1": "f1",
    }.items():
        evaluator = MulticlassClassificationEvaluator(
            labelCol="true_label", metricName=mllib_metric
        )
        assert scores[metric] == pytest.approx(evaluator.evaluate(predictions_df))


def test_ranking_breaks_ties_by_mcc_then_model_name(spark):
    scores = [
        ("t", "b", 0.5 + 1e-12, 0.1),
        ("t", "a", 0.5, 0.1),
        ("t", "c", 0.5, 0.2),
        ("t", "d", 0.6, 0.0),
    ]
    scores_df = make_df(
        spark,
        {"task": "string", "model": "string", "f1": "double", "mcc": "double"},
        scores,
    )
    ranked_df = evaluation.rank_models(scores_df, ["task"]).select("model", "rank")
    assert dict(rows(ranked_df)) == {"d": 1, "c": 2, "a": 3, "b": 4}
