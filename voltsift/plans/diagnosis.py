"""Jobs for drift detection and batch inference on a new delivery, and for finding unreported faults."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.operators.cleaning import limits_from_frame
from voltsift.operators.comparison import (
    binary_task,
    compare_classifiers,
    multiclass_task,
)
from voltsift.operators.cross_validation import rank_suspected_faults, score_out_of_fold
from voltsift.operators.daily import daily_profiles
from voltsift.operators.drift import channel_drift
from voltsift.operators.evaluation import confusion_counts, model_scores
from voltsift.operators.joins import stack
from voltsift.operators.models import DayModel, random_forest
from voltsift.operators.sampling import stratified_split
from voltsift.plans.cleaning import LIMITS_TABLE
from voltsift.plans.daily import store_daily_profiles
from voltsift.plans.labeling import ingest_delivery
from voltsift.plans.study import store_comparison
from voltsift.schema import DAY_KEY, TARGETS
from voltsift.session import run_concurrently
from voltsift.sources.inputs import InputFolder
from voltsift.sources.model_store import ModelStore
from voltsift.sources.tables import OutputFolder


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each channel's drift from the stored readings to check that fitted parameters still suit the delivery."""
    inputs = InputFolder(spark, data_dir)
    return channel_drift(inputs.measurements(), inputs.raw_readings())


def diagnose_new_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each complete day of the delivery with the best binary and multiclass models.

    Returns the predictions alongside the labels from the depots' reports. The two studies use only the stored
    readings and the fault log, and write their usual tables. Each task's best model is saved under ``winners/<task>``
    and, like ``cleaning_limits``, reloaded before use. A prediction is null if a constant channel leaves one of the
    model's features undefined. Also writes ``delivery_verdicts``, ``delivery_confusion`` and ``delivery_scores``.
    """
    inputs = InputFolder(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    for validate_input in (
        inputs.measurements,
        inputs.fault_log,
        inputs.raw_readings,
        inputs.fault_workbooks,
    ):
        validate_input()
    best_models, (readings, timeline) = run_concurrently(
        spark,
        [
            partial(_store_best_models, inputs, outputs),
            partial(ingest_delivery, inputs, outputs),
        ],
    )
    days = daily_profiles(
        readings, timeline, limits_from_frame(outputs.table(LIMITS_TABLE).read())
    )
    for task, (model_name, model) in best_models.items():
        days = model.predict_class(days.withColumn(f"{task}_model", F.lit(model_name)))
        days = days.withColumnRenamed("prediction", f"{task}_prediction")
    task_cols = [
        f"{task}_{suffix}" for task in best_models for suffix in ("model", "prediction")
    ]
    scored_days = days.withColumn(
        "binary_prediction", F.col("binary_prediction").cast("int")
    )
    predictions = outputs.write(
        "delivery_verdicts",
        scored_days.select(*DAY_KEY, "n_samples", *TARGETS, *task_cols),
    )

    model_key = ["task", "model"]
    labels_and_predictions = stack(
        *[_select_labels_and_predictions(predictions, task) for task in best_models]
    )
    confusion = outputs.write(
        "delivery_confusion", confusion_counts(labels_and_predictions, model_key)
    )
    outputs.write("delivery_scores", model_scores(confusion, model_key))
    return predictions


def find_unreported_faults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every archived day out of fold and rank the suspected faults among days labelled healthy.

    Each day is scored by a random forest trained without its metering point. Writes the suspected faults to
    ``inspection_list`` and each fold's metrics to ``fold_scores``.
    """
    scored_days = score_out_of_fold(
        InputFolder(spark, data_dir).day_archive(), random_forest()
    )
    ranked_days = rank_suspected_faults(scored_days)
    predictions = scored_days.selectExpr(
        "fold", "target_binary AS true_label", "int(probability > 0.5) AS prediction"
    )
    OutputFolder(spark, output_dir).write_all(
        inspection_list=ranked_days.filter("inspection_rank IS NOT NULL"),
        fold_scores=model_scores(confusion_counts(predictions, ["fold"]), ["fold"]),
    )
    return ranked_days


def _store_best_models(
    inputs: InputFolder, outputs: OutputFolder
) -> dict[str, tuple[str, DayModel]]:
    """Run both studies, save the best classifiers, and return each one's name and reloaded model, keyed by task."""
    days = store_daily_profiles(inputs, outputs)
    comparison = compare_classifiers(
        stratified_split(days), [binary_task(), multiclass_task(days)]
    )
    best_model_keys = sorted(
        store_comparison(comparison, outputs)
        .filter("rank = 1")
        .select("task", "model")
        .collect()
    )

    def save_and_reload(task: str, model_name: str) -> tuple[str, tuple[str, DayModel]]:
        store = ModelStore(inputs.spark, outputs.location(f"winners/{task}"))
        store.save(comparison.models[task, model_name])
        return task, (model_name, store.load())

    return dict(
        run_concurrently(
            inputs.spark,
            [partial(save_and_reload, *model_key) for model_key in best_model_keys],
        )
    )


def _select_labels_and_predictions(predictions: DataFrame, task: str) -> DataFrame:
    label_exprs = [
        f"string(target_{task}) AS true_label",
        f"string({task}_prediction) AS prediction",
    ]
    return predictions.selectExpr(
        f"'{task}' AS task", f"{task}_model AS model", *label_exprs
    )
