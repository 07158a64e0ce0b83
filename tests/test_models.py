"""Tests for model fitting and scoring, with a focus on degenerate training sets."""

import json
import subprocess
import sys
import threading
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    RandomForestClassifier,
)
from pyspark.sql import functions as F

from tests.building import NAN, make_df
from tests.comparing import assert_same_rows, collect_records, rows, run_sql
from tests.fit_with_cores import fit_and_predict
from tests.test_physical_plans import get_executed_plan
from voltsift.operators import models
from voltsift.operators.comparison import (
    Task,
    binary_task,
    compare_classifiers,
    multiclass_task,
)
from voltsift.operators.cross_validation import rank_suspected_faults, score_out_of_fold
from voltsift.operators.features import numeric_features
from voltsift.operators.models import Target
from voltsift.plans import diagnosis, features, features_sql, study
from voltsift.plans import models as jobs
from voltsift.schema import LABELLED_DAYS
from voltsift.session import ResourceBudget, materialize, overridden
from voltsift.sources.inputs import InputFolder
from voltsift.sources.tables import OutputFolder

LOGISTIC_PARAMS = {
    "maxIter": 50,
    "regParam": 0.0,
    "fitIntercept": True,
    "standardization": True,
}
FOREST_PARAMS = {
    "numTrees": 100,
    "maxDepth": 8,
    "seed": 42,
    "impurity": "gini",
    "bootstrap": True,
}
EXPECTED_PARAMS = {
    jobs.binary_logistic: {**LOGISTIC_PARAMS, "family": "binomial"},
    jobs.binary_forest: FOREST_PARAMS,
    jobs.binary_gbt: {
        "maxIter": 50,
        "maxDepth": 5,
        "stepSize": 0.1,
        "seed": 42,
        "lossType": "logistic",
    },
    jobs.multiclass_logistic: {**LOGISTIC_PARAMS, "family": "multinomial"},
    jobs.multiclass_forest: FOREST_PARAMS,
    jobs.multiclass_tree: {"maxDepth": 8, "seed": 42, "impurity": "gini"},
    jobs.binary_logistic_coefficients: {**LOGISTIC_PARAMS, "family": "binomial"},
    jobs.score_new_days: FOREST_PARAMS,
    diagnosis.find_unreported_faults: FOREST_PARAMS,
    features.binary_importance: {**FOREST_PARAMS, "numTrees": 80, "maxDepth": 5},
}


def make_days_df(spark, samples):
    """Build a DataFrame of labelled days with a single feature ``x`` from (label, value) pairs."""
    days = [
        (f"M{i}", date(2024, 1, 1), int(label != "0"), label, x)
        for i, (label, x) in enumerate(samples)
    ]
    return make_df(spark, {**LABELLED_DAYS, "x": "double"}, days)


def test_coefficients_match_reported_loss_and_are_near_optimal(spark, small_data):
    terms = collect_records(jobs.binary_logistic_coefficients(spark, small_data))
    days = run_sql(features_sql.FEATURE_VECTORS, small_data)
    x = np.c_[days["features"].to_pylist(), np.ones(len(days))]
    y = days["target_binary"].to_numpy()

    def log_loss(weights):
        return np.mean(np.logaddexp(0, x @ weights) - y * (x @ weights))

    optimal_weights = np.zeros(x.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ optimal_weights))
        optimal_weights += np.linalg.lstsq(
            x.T * (probs * (1 - probs)) @ x, x.T @ (y - probs), rcond=1e-15
        )[0]
    assert terms[-1]["term"] == "intercept" and {term["n_rows"] for term in terms} == {
        len(days)
    }
    assert terms[0]["log_loss"] == pytest.approx(
        log_loss(np.array([term["coefficient"] for term in terms])), rel=1e-9
    )
    assert terms[0]["log_loss"] <= log_loss(optimal_weights) + 0.01


@pytest.mark.parametrize("labels", ["0001", "0000", "1111"])
def test_coefficients_are_finite_and_zero_for_constant_feature(spark, labels):
    terms = collect_records(
        models.logistic_coefficients(
            make_days_df(spark, [(label, 0.1) for label in labels * 400]), ["x"]
        )
    )
    assert terms[0]["coefficient"] == 0
    assert 1 / (1 + np.exp(-terms[1]["coefficient"])) == pytest.approx(
        labels.count("1") / 4, abs=1e-3
    )
    assert np.isfinite([terms[1]["coefficient"], terms[1]["log_loss"]]).all()


def test_model_is_independent_of_partitioning_and_row_order(spark, small_data):
    days_df = InputFolder(spark, small_data).day_archive()
    baseline_importances, repartitioned_importances = (
        models.feature_importances(df, Target.any_fault(), numeric_features(days_df))
        for df in (
            days_df,
            days_df.repartition(5).sortWithinPartitions(F.desc("u2_norm_avg")),
        )
    )
    assert baseline_importances == pytest.approx(repartitioned_importances)


def test_model_is_independent_of_core_count(spark, medium_data):
    cores = "2" if spark.sparkContext.defaultParallelism > 2 else "8"
    command = [sys.executable, "-m", "tests.fit_with_cores", cores, medium_data]
    with subprocess.Popen(
        command, cwd=Path(__file__).parents[1], stdout=subprocess.PIPE
    ) as process:
        results = fit_and_predict(spark, medium_data)
        subprocess_results = json.loads(process.stdout.read().splitlines()[-1])
    for (importances, predictions), (other_importances, other_predictions) in zip(
        results, subprocess_results, strict=True
    ):
        assert (
            importances == pytest.approx(other_importances, rel=1e-9)
            and predictions == other_predictions
        )


@pytest.mark.parametrize("job", EXPECTED_PARAMS)
def test_job_uses_documented_hyperparameters(spark, tiny_data, monkeypatch, job):
    def raise_with_params(_training_set, classifier):
        raise InterruptedError(
            {name: classifier.getOrDefault(name) for name in EXPECTED_PARAMS[job]}
        )

    monkeypatch.setattr(models.TrainingSet, "fit", raise_with_params)
    with pytest.raises(InterruptedError) as exc_info:
        job(spark, tiny_data)
    assert exc_info.value.args == (EXPECTED_PARAMS[job],)


def test_study_classifiers_use_same_hyperparameters_as_jobs(spark):
    tasks = binary_task(), multiclass_task(make_days_df(spark, [("0", 0.0)]))
    classifiers = [
        classifier for task in tasks for classifier in task.classifiers.values()
    ]
    for classifier, expected in zip(
        classifiers, list(EXPECTED_PARAMS.values())[:6], strict=True
    ):
        assert {name: classifier.getOrDefault(name) for name in expected} == expected


def test_max_classes_is_enforced_and_configurable(spark):
    days_df = make_days_df(spark, [("0", 0.0), ("1", 0.0), ("2", 0.0)])
    with pytest.raises(ValueError, match="max_classes"):
        multiclass_task(days_df, max_classes=2)
    assert multiclass_task(days_df, max_classes=3).target.classes == ["0", "1", "2"]


def test_meter_is_not_scored_without_valid_out_of_fold_data(spark):
    days_df = make_days_df(spark, [("1", 1.0), ("0", NAN)])
    scored_df = rank_suspected_faults(
        score_out_of_fold(days_df, models.decision_tree(), folds=2)
    )
    actual = rows(scored_df.select("eic", "skipped", "probability", "inspection_rank"))
    assert sorted(actual) == [("M0", False, None, None), ("M1", True, None, None)]


def test_forests_over_cache_budget_fit_sequentially_with_same_scores(
    spark, monkeypatch
):
    days_df = make_days_df(spark, [(str(i % 2), i % 2 + i / 20) for i in range(40)])
    original_fit = RandomForestClassifier.fit
    ran_concurrently = []

    def fit_after_barrier(forest, vectors_df):
        try:
            barrier.wait()
            ran_concurrently.append(True)
        except threading.BrokenBarrierError:
            ran_concurrently.append(False)
        return original_fit(forest, vectors_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_after_barrier)
    barrier = threading.Barrier(2, timeout=60)
    concurrent_scores = rows(
        score_out_of_fold(days_df, models.random_forest(trees=3), folds=2)
    )
    barrier = threading.Barrier(2, timeout=3)
    with overridden(spark, {"spark.voltsift.forestCacheBytesPerCore": "1"}):
        sequential_scores = rows(
            score_out_of_fold(days_df, models.random_forest(trees=3), folds=2)
        )
    assert ran_concurrently == [True, True, False, False]
    assert len(sequential_scores) == 40 and sorted(sequential_scores) == sorted(
        concurrent_scores
    )


def test_resource_budget_is_released_on_failure():
    budget = ResourceBudget()
    with pytest.raises(InterruptedError), budget.take(2, limit=1):
        raise InterruptedError
    acquire_thread = threading.Thread(
        target=budget.take(2, limit=1).__enter__, daemon=True
    )
    acquire_thread.start()
    acquire_thread.join(timeout=10)
    assert not acquire_thread.is_alive()


def test_class_unseen_in_training_is_still_scored(spark):
    days_df = make_days_df(
        spark,
        [
            ("0", 0.0),
            ("0", 0.1),
            ("1", 1.0),
            ("1", 1.1),
            ("1+2", 2.0),
            ("1", NAN),
            ("1", None),
        ],
    )
    model = models.fit_model(
        days_df.filter("x < 2"),
        Target.fault_combination(days_df),
        ["x"],
        models.decision_tree(),
    )
    assert [
        day["prediction"] for day in collect_records(model.predict_class(days_df))
    ] == ["0", "0", "1", "1", "1", None, None]


@pytest.mark.parametrize("label", ["0", "1"])
def test_training_on_one_class_predicts_that_class(spark, label):
    days_df = make_days_df(spark, [(label, 0.0), (label, 1.0)] * 10)
    training_set = models.TrainingSet.build(days_df, Target.any_fault(), ["x"])
    for classifier in (
        models.logistic_regression(),
        models.random_forest(),
        GBTClassifier(maxIter=2),
    ):
        model = training_set.fit(classifier)
        assert {
            day["prediction"] for day in collect_records(model.predict_fault(days_df))
        } == {int(label)}
        assert {
            day["prediction"] for day in collect_records(model.predict_class(days_df))
        } == {label}


def test_fit_raises_without_valid_training_days(spark):
    with pytest.raises(ValueError, match="no training day"):
        models.fit_model(
            make_days_df(spark, [("0", NAN)]),
            Target.any_fault(),
            ["x"],
            models.decision_tree(),
        )


def test_leaderboard_handles_single_class_and_no_valid_test_days(spark):
    split_df = make_days_df(spark, [("0", 0.0), ("0", 1.0), ("0", None)]).withColumn(
        "is_train", F.isnotnull("x")
    )
    task = multiclass_task(split_df)
    comparison = compare_classifiers(split_df, [task])
    assert sorted(rows(comparison.leaderboard.drop("task"))) == [
        (model, 2, 1, [], 0.0, 0.0, 0.0, 0.0, 0.0, rank)
        for rank, model in enumerate(sorted(task.classifiers), 1)
    ]
    assert rows(comparison.split_sizes) == [("multiclass", 2, 1, 0, 1)]


def test_comparison_runs_each_model_once_per_test_day(spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "voltsift.operators.comparison.materialize", record_plan_and_materialize
    )
    days_df = make_days_df(
        spark, [("0", 0.0), ("1", 1.0), ("0", 0.1), ("1", 0.9), ("1", NAN)]
    )
    split_df = materialize(days_df.withColumn("is_train", F.col("x").isin(0.0, 1.0)))
    leaderboard_df = compare_classifiers(
        split_df, [Task("own", Target.any_fault(), {"tree": models.decision_tree()})]
    ).leaderboard
    assert sorted(rows(leaderboard_df.select(F.inline("confusion")))) == [
        ("0", "0", 1),
        ("1", "1", 1),
    ]
    udf_nodes = [node for plan in plans for node in plan.splitlines() if "UDF(" in node]
    assert udf_nodes and not any("Filter" in node for node in udf_nodes)


def test_node_id_caching_does_not_change_shallow_forest_predictions(spark):
    days_df = make_days_df(spark, [(str(i % 3 % 2), float(i)) for i in range(60)])
    training_set = models.TrainingSet.build(days_df, Target.any_fault(), ["x"])
    forest = models.random_forest(4, depth=5)
    assert not forest.getCacheNodeIds() and models.random_forest().getCacheNodeIds()
    without_cache_df, with_cache_df = (
        training_set.fit(clf).predict_fault(days_df)
        for clf in (forest, forest.copy().setCacheNodeIds(True))
    )
    assert sorted(rows(without_cache_df)) == sorted(rows(with_cache_df))


def test_compare_models_accepts_custom_classifiers(spark, tiny_data):
    classifiers = {
        "stump": DecisionTreeClassifier(maxDepth=1),
        "svm": LinearSVC(maxIter=5),
    }
    leaderboard_df = study.compare_models(
        spark, tiny_data, tasks=[Task("own", Target.any_fault(), classifiers)]
    )
    assert sorted(rows(leaderboard_df.select("task", "model"))) == [
        ("own", "stump"),
        ("own", "svm"),
    ]


def test_training_day_importance_matches_study_feature_selection(
    spark, tiny_data, tmp_path
):
    study.multiclass_fault_study(spark, tiny_data, str(tmp_path))
    ranking_df = study.training_day_importance(spark, tiny_data)
    assert dict(rows(ranking_df.filter("selected").groupBy("task").count())) == {
        "binary": 20,
        "multiclass": 20,
    }
    stored_df = OutputFolder(spark, str(tmp_path)).table("importances").read()
    assert_same_rows(rows(ranking_df.filter("task = 'multiclass'")), rows(stored_df))
