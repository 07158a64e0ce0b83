"""Tests for the training jobs and end-to-end studies, evaluated on held-out days."""

import os
from collections import Counter
from typing import NamedTuple

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_records, rows, run_sql
from voltsift.cli import run_job
from voltsift.operators.cleaning import fit_limits
from voltsift.operators.daily import daily_profiles
from voltsift.operators.features import numeric_features
from voltsift.operators.labeling import build_fault_timeline
from voltsift.operators.profiling import describe_channels
from voltsift.operators.sampling import stratified_split
from voltsift.plans import daily_sql, diagnosis, features_sql, ingest, study
from voltsift.plans import models as jobs
from voltsift.sources.inputs import InputFolder
from voltsift.sources.model_store import ModelStore
from voltsift.sources.tables import OutputFolder

MODELS = {
    "binary": {"logistic_regression", "random_forest", "gradient_boosted_trees"},
    "multiclass": {"logistic_regression", "random_forest", "decision_tree"},
}
STUDY_JOBS_FROM_READINGS = (
    study.binary_fault_study,
    study.multiclass_fault_study,
    study.fault_study_end_to_end,
    diagnosis.diagnose_new_delivery,
)


class TrainingRun(NamedTuple):
    rows: list[dict]
    outputs: OutputFolder


@pytest.fixture(scope="module")
def runs(spark, small_data, medium_data, tmp_path_factory, run_ahead):
    output_root = tmp_path_factory.mktemp("runs")

    def run(job):
        outputs = OutputFolder(spark, str(output_root / job.__name__))
        data_dir = medium_data if job in STUDY_JOBS_FROM_READINGS else small_data
        return TrainingRun(
            collect_records(run_job(spark, job.__name__, data_dir, outputs.path)),
            outputs,
        )

    return run_ahead(run)


def reference_mcc(pairs):
    """Compute MCC from its definition: the correlation between one-hot encoded labels and predictions."""
    classes = sorted({label for pair in pairs for label in pair})
    y_true, y_pred = (
        np.array([[label == c for c in classes] for label in labels], float)
        for labels in zip(*pairs)
    )
    y_true = y_true - y_true.mean(axis=0)
    y_pred = y_pred - y_pred.mean(axis=0)
    return np.sum(y_true * y_pred) / np.sqrt(np.sum(y_true**2) * np.sum(y_pred**2))


def weighted_precision_and_f1(pairs):
    support, pred_counts = (Counter(labels) for labels in zip(*pairs))
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )
    precision = sum(
        support[label] * n / pred_counts[label] for label, n in true_positives.items()
    )
    f1 = sum(
        support[label] * 2 * n / (support[label] + pred_counts[label])
        for label, n in true_positives.items()
    )
    return precision / len(pairs), f1 / len(pairs)


def validate_holdout_predictions(days, data_dir):
    """Assert the invariants common to all holdout jobs and return the scored days."""
    assert (
        len(days)
        == len({(day["eic"], day["day"]) for day in days})
        == len(run_sql("FROM day_archive", data_dir))
    )
    assert sum(not day["skipped"] for day in days) == len(
        run_sql(features_sql.FEATURE_VECTORS, data_dir)
    )
    train_counts = Counter(day["target_binary"] for day in days if day["is_train"])
    assert train_counts == {
        label: n * 4 // 5
        for label, n in Counter(day["target_binary"] for day in days).items()
    }
    assert all(
        (day["prediction"] is None) == (day["is_train"] or day["skipped"])
        for day in days
    )
    return [day for day in days if day["prediction"] is not None]


def check_leaderboard(entries, task, days_df, min_mcc):
    class_sizes = [
        size for _, size in days_df.groupBy("target_binary").count().collect()
    ]
    n_train = sum(size * 4 // 5 for size in class_sizes)
    assert {entry["model"] for entry in entries} == MODELS[task]
    ranked = sorted(
        entries,
        key=lambda entry: (
            -round(entry["f1"], 9),
            -round(entry["mcc"], 9),
            entry["model"],
        ),
    )
    assert [entry["rank"] for entry in ranked] == [1, 2, 3]
    label_counts = []
    for entry in entries:
        pairs = [
            (cell["true_label"], cell["prediction"])
            for cell in entry["confusion"]
            for _ in range(cell["n"])
        ]
        label_counts.append(Counter(label for label, _ in pairs))
        assert (entry["n_train"], entry["n_test"]) == (
            n_train,
            sum(class_sizes) - n_train,
        )
        assert 0 < len(pairs) <= entry["n_test"]
        assert entry["accuracy"] == pytest.approx(
            np.mean([label == prediction for label, prediction in pairs])
        )
        assert entry["recall"] == pytest.approx(entry["accuracy"])
        assert (entry["precision"], entry["f1"]) == pytest.approx(
            weighted_precision_and_f1(pairs)
        )
        assert (
            entry["mcc"] == pytest.approx(reference_mcc(pairs))
            and entry["mcc"] >= min_mcc
        )
    assert label_counts[0] == label_counts[1] == label_counts[2]


@pytest.mark.parametrize(
    "job", [jobs.binary_logistic, jobs.binary_forest, jobs.binary_gbt]
)
def test_binary_classifiers_on_held_out_days(runs, small_data, job):
    scored = validate_holdout_predictions(runs[job].result().rows, small_data)
    assert all(
        0 <= day["probability"] <= 1 and day["prediction"] == (day["probability"] > 0.5)
        for day in scored
    )
    assert (
        reference_mcc([(day["target_binary"], day["prediction"]) for day in scored])
        >= 0.5
    )


@pytest.mark.parametrize(
    "job", [jobs.multiclass_logistic, jobs.multiclass_forest, jobs.multiclass_tree]
)
def test_multiclass_classifiers_on_held_out_days(runs, small_data, job):
    days = runs[job].result().rows
    scored = validate_holdout_predictions(days, small_data)
    assert {day["prediction"] for day in scored} <= {
        day["target_multiclass"] for day in days
    }
    assert (
        reference_mcc([(day["target_multiclass"], day["prediction"]) for day in scored])
        >= 0.35
    )


@pytest.mark.parametrize("job", [study.compare_models])
def test_compare_models_ranks_all_six_classifiers(spark, runs, small_data, job):
    leaderboard, outputs = runs[job].result()
    for sizes in collect_records(outputs.table("split_sizes").read()):
        entries = [entry for entry in leaderboard if entry["task"] == sizes["task"]]
        check_leaderboard(
            entries, sizes["task"], InputFolder(spark, small_data).day_archive(), 0.35
        )
        assert (
            sum(cell["n"] for cell in entries[0]["confusion"])
            == sizes["n_test"] - sizes["n_test_skipped"]
        )
    assert len(leaderboard) == 6


@pytest.mark.parametrize(
    "job, task, least_mcc",
    [
        (study.binary_fault_study, "binary", 0.45),
        (study.multiclass_fault_study, "multiclass", 0.3),
    ],
)
def test_studies_from_stored_readings(runs, job, task, least_mcc):
    leaderboard, outputs = runs[job].result()
    check_leaderboard(
        leaderboard, task, outputs.table("daily_profiles").read(), least_mcc
    )
    (best_entry,) = [entry for entry in leaderboard if entry["rank"] == 1]
    cells = collect_records(outputs.table("winner_confusion").read())
    assert cells == [
        {"task": task, "model": best_entry["model"], **cell}
        for cell in best_entry["confusion"]
    ]
    assert outputs.table("importances").read().filter("selected").count() == 20
    class_sizes = Counter(
        str(day[f"target_{task}"])
        for day in collect_records(outputs.table("daily_profiles").read())
    )
    indexed = enumerate(
        sorted(
            class_sizes,
            key=lambda label: (-class_sizes[label] * (task == "multiclass"), label),
        )
    )
    assert_same_rows(
        rows(outputs.table("class_list").read()),
        [(task, label, index) for index, label in indexed],
    )


@pytest.mark.parametrize("job", [study.fault_study_end_to_end])
def test_end_to_end_study_writes_all_reports(runs, job):
    leaderboard, outputs = runs[job].result()
    tables = {
        name: outputs.table(name).read()
        for name in os.listdir(outputs.path)
        if name != "results"
    }
    for task in MODELS:
        check_leaderboard(
            [entry for entry in leaderboard if entry["task"] == task],
            task,
            tables["daily_profiles"],
            0.3,
        )
    assert set(tables) == {
        *(
            "converted_delivery",
            "workbook_fault_log",
            "quarantined_reports",
            "rejected_workbooks",
        ),
        *(
            "reading_classes",
            "sample_classes",
            "day_classes",
            "channel_profile",
            "cleaning_limits",
            "daily_profiles",
        ),
        *(
            "training_correlations",
            "importances",
            "class_list",
            "split_sizes",
            "leaderboard",
            "winner_confusion",
        ),
    }
    assert not any(table.isEmpty() for table in tables.values())
    readings_df, _ = ingest.read_converted_delivery(outputs)
    assert (
        sum(row["n_readings"] for row in collect_records(tables["reading_classes"]))
        == readings_df.count()
    )
    assert sum(n for _, n in rows(tables["sample_classes"])) == pytest.approx(
        readings_df.count() / 10, rel=0.03
    )
    assert_same_rows(
        rows(tables["channel_profile"]), rows(describe_channels(readings_df))
    )


@pytest.mark.parametrize("job", [study.training_day_correlations])
def test_training_day_correlations_match_numpy(runs, job):
    actual, outputs = runs[job].result()
    days_df = outputs.table("daily_profiles").read()
    feature_cols = numeric_features(days_df)
    matrix = np.corrcoef(
        rows(
            stratified_split(days_df).filter("is_train").select(feature_cols).dropna()
        ),
        rowvar=False,
    )
    top_correlations = np.sort(np.abs(matrix[np.triu_indices(len(feature_cols), 1)]))[
        ::-1
    ][:20]
    assert [pair["abs_correlation"] for pair in actual] == pytest.approx(
        top_correlations
    )
    for pair in actual:
        i = feature_cols.index(pair["attribute_1"])
        j = feature_cols.index(pair["attribute_2"])
        assert pair["correlation"] == pytest.approx(matrix[i, j])


@pytest.mark.parametrize("job", [jobs.score_new_days])
def test_scores_new_days_with_saved_random_forest(spark, runs, small_data, job):
    predictions, outputs = runs[job].result()
    expected = run_sql(daily_sql.FLAT_DAYS_PER_CLASS, small_data).to_pylist()
    class_sizes = {row["target_binary"]: row["n_days"] for row in expected}
    assert Counter(day["target_binary"] for day in predictions) == class_sizes
    pairs = [
        (day["target_binary"], day["prediction"])
        for day in predictions
        if day["probability"] is not None
    ]
    assert len(predictions) - len(pairs) == sum(row["n_skipped"] for row in expected)
    assert reference_mcc(pairs) >= 0.45
    model = ModelStore(spark, outputs.location(jobs.FOREST_FOLDER)).load()
    assert model.features == numeric_features(
        InputFolder(spark, small_data).day_archive()
    )
    saved_df = outputs.table("day_verdicts").read()
    rescored_df = model.predict_fault(outputs.table("daily_profiles").read())
    assert_same_rows(rows(saved_df), rows(rescored_df.select(*predictions[0])))


@pytest.mark.parametrize("job", [diagnosis.diagnose_new_delivery])
def test_scores_delivery_with_saved_best_models(spark, runs, medium_data, job):
    predictions, outputs = runs[job].result()
    (readings_df, _), reports_df = (
        ingest.read_converted_delivery(outputs),
        outputs.table("workbook_fault_log").read(),
    )
    days_df = daily_profiles(
        readings_df,
        build_fault_timeline(reports_df),
        fit_limits(InputFolder(spark, medium_data).measurements()),
    )
    best_models = dict(
        rows(
            outputs.table("leaderboard")
            .read()
            .filter("rank = 1")
            .select("task", "model")
        )
    )
    scores = {
        entry["task"]: entry
        for entry in collect_records(outputs.table("delivery_scores").read())
    }
    for task, min_mcc in (("binary", 0.45), ("multiclass", 0.3)):
        assert {day[f"{task}_model"] for day in predictions} == {best_models[task]}
        scored_df = (
            ModelStore(spark, outputs.location(f"winners/{task}"))
            .load()
            .predict_class(days_df)
        )
        expected = rows(scored_df.select("eic", "day", f"target_{task}", "prediction"))
        actual = [
            (day["eic"], day["day"], day[f"target_{task}"], day[f"{task}_prediction"])
            for day in predictions
        ]
        assert sorted(tuple(map(str, row)) for row in actual) == sorted(
            tuple(map(str, row)) for row in expected
        )
        pairs = [row[2:] for row in actual if row[3] is not None]
        assert scores[task]["f1"] == pytest.approx(weighted_precision_and_f1(pairs)[1])
        assert (
            scores[task]["mcc"] == pytest.approx(reference_mcc(pairs))
            and scores[task]["mcc"] >= min_mcc
        )


@pytest.mark.parametrize("job", [diagnosis.find_unreported_faults])
def test_scores_all_days_out_of_fold(runs, small_data, job):
    days, outputs = runs[job].result()
    assert len(days) == len(run_sql("FROM day_archive", small_data))
    eics_per_fold = Counter(
        fold for _, fold in {(day["eic"], day["fold"]) for day in days}
    )
    assert (
        eics_per_fold.total() == len({day["eic"] for day in days})
        and np.ptp([eics_per_fold[fold] for fold in range(1, 6)]) <= 1
    )
    assert all(day["skipped"] == (day["probability"] is None) for day in days)
    scored = [day for day in days if not day["skipped"]]
    flagged_days = [
        day for day in scored if day["probability"] > 0.5 and not day["target_binary"]
    ]
    flagged_days.sort(key=lambda day: (-day["probability"], day["eic"], day["day"]))
    assert [day["inspection_rank"] for day in flagged_days] == list(
        range(1, len(flagged_days) + 1)
    )
    assert (
        collect_records(
            outputs.table("inspection_list").read().orderBy("inspection_rank")
        )
        == flagged_days
        != []
    )
    assert (
        reference_mcc(
            [(day["target_binary"], day["probability"] > 0.5) for day in scored]
        )
        >= 0.5
    )
    for fold in collect_records(outputs.table("fold_scores").read()):
        pairs = [
            (day["target_binary"], day["probability"] > 0.5)
            for day in scored
            if day["fold"] == fold["fold"]
        ]
        assert (fold["f1"], fold["mcc"]) == pytest.approx(
            (weighted_precision_and_f1(pairs)[1], reference_mcc(pairs))
        )
