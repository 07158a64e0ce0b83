"""Fault study pipelines that train and rank classifiers from readings and fault reports.

Every comparison writes ``leaderboard``, ``winner_confusion``, ``importances``, ``class_list`` and ``split_sizes``.
Class labels are indexed over all days. Split sizes include days skipped because a selected feature is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.functions.moments import merge_partial_aggregates
from voltsift.operators import comparison
from voltsift.operators.cleaning import fit_limits_and_quartiles, limits_to_frame
from voltsift.operators.comparison import Comparison, Task, binary_task, multiclass_task
from voltsift.operators.daily import daily_profiles
from voltsift.operators.features import numeric_features, top_correlations
from voltsift.operators.labeling import partial_aggregates_by_label
from voltsift.operators.profiling import (
    class_distribution,
    describe_from_aggregates,
    summary_aggregates,
)
from voltsift.operators.sampling import sample_sizes, stratified_split
from voltsift.plans.daily import store_daily_profiles
from voltsift.plans.labeling import ingest_delivery
from voltsift.schema import TARGETS
from voltsift.session import materialize, run_concurrently
from voltsift.sources.inputs import InputFolder
from voltsift.sources.tables import OutputFolder


def fault_study_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the binary and multiclass leaderboards from a raw delivery and the depots' fault workbooks.

    Also writes every intermediate table and report. A rerun reuses the prepared readings if they were fully written.
    The readings are scanned for ingestion, quantiles and daily profiles, plus one scan shared by all reports.
    """
    outputs = OutputFolder(spark, output_dir)
    readings, timeline = ingest_delivery(InputFolder(spark, data_dir), outputs)
    limits, quartiles = fit_limits_and_quartiles(readings)
    days = outputs.write("daily_profiles", daily_profiles(readings, timeline, limits))
    split = stratified_split(days)

    def write_reports() -> None:
        aggregates = sample_sizes(F.col("in_sample")) | summary_aggregates(quartiles)
        class_stats = materialize(
            partial_aggregates_by_label(readings, timeline, aggregates)
            .groupBy(*TARGETS)
            .agg(*merge_partial_aggregates(aggregates))
        )
        outputs.write_all(
            reading_classes=class_stats.select(*TARGETS, "n_readings"),
            sample_classes=class_stats.groupBy("target_binary").agg(
                F.sum("n_sampled").alias("n_sampled")
            ),
            day_classes=class_distribution(days, "n_days"),
            channel_profile=describe_from_aggregates(class_stats, quartiles),
            cleaning_limits=limits_to_frame(spark, limits),
            training_correlations=_training_correlations(split),
        )

    leaderboard, _ = run_concurrently(
        spark,
        [
            lambda: _run_comparison(
                split, [binary_task(), multiclass_task(days)], outputs
            ),
            write_reports,
        ],
    )
    return leaderboard


def binary_fault_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank three classifiers that predict whether a day has any fault, using stored readings and the fault log."""
    outputs = OutputFolder(spark, output_dir)
    days = store_daily_profiles(InputFolder(spark, data_dir), outputs)
    return _run_comparison(stratified_split(days), [binary_task()], outputs).drop(
        "task"
    )


def multiclass_fault_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank three classifiers that predict a day's fault combination, using stored readings and the fault log."""
    outputs = OutputFolder(spark, output_dir)
    days = store_daily_profiles(InputFolder(spark, data_dir), outputs)
    return _run_comparison(
        stratified_split(days), [multiclass_task(days)], outputs
    ).drop("task")


def training_day_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 20 most correlated feature pairs in the training set used by both studies."""
    days = store_daily_profiles(
        InputFolder(spark, data_dir), OutputFolder(spark, output_dir)
    )
    return _training_correlations(stratified_split(days))


def training_day_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the importance ranking each study uses for feature selection, without training its classifiers."""
    days = store_daily_profiles(
        InputFolder(spark, data_dir), OutputFolder(spark, output_dir)
    )
    return comparison.select_features(
        stratified_split(days), [binary_task(), multiclass_task(days)]
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tasks: Sequence[Task] | None = None,
) -> DataFrame:
    """Build leaderboards for ``tasks`` on one split of the archived days. Defaults to the study's six classifiers."""
    days = InputFolder(spark, data_dir).day_archive()
    tasks = tasks or [binary_task(), multiclass_task(days)]
    return _run_comparison(
        stratified_split(days), tasks, OutputFolder(spark, output_dir)
    )


def store_comparison(result: Comparison, outputs: OutputFolder) -> DataFrame:
    """Write a comparison's tables and return the leaderboard."""
    leaderboard = outputs.write_all(**result.tables())["leaderboard"]
    outputs.write("winner_confusion", comparison.best_model_confusion(leaderboard))
    return leaderboard


def _training_correlations(split: DataFrame) -> DataFrame:
    return top_correlations(split.filter("is_train"), numeric_features(split))


def _run_comparison(
    split: DataFrame, tasks: Sequence[Task], outputs: OutputFolder
) -> DataFrame:
    return store_comparison(comparison.compare_classifiers(split, tasks), outputs)
