"""Jobs that prepare the archived days for training: splits, feature vectors, correlations, label indices and importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.operators import features, sampling
from voltsift.operators.classes import LabelIndex
from voltsift.operators.features import numeric_features
from voltsift.operators.models import Target, feature_importances
from voltsift.operators.profiling import class_distribution
from voltsift.schema import DAY_KEY, TARGETS
from voltsift.sources.inputs import InputFolder
from voltsift.sources.tables import OutputFolder


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived day to an exact 80/20 train/test split, stratified by the binary target."""
    split_df = sampling.stratified_split(InputFolder(spark, data_dir).day_archive())
    return split_df.select(*DAY_KEY, "target_binary", "class_count", "is_train")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and test days per fault combination, and flag combinations missing from the training set.

    The split is stratified only by the binary target, so the training set can miss rare combinations.
    """
    return sampling.split_balance(
        sampling.stratified_split(InputFolder(spark, data_dir).day_archive())
    )


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble a feature vector for each archived day, skipping days with missing features.

    Writes the total and skipped day counts to ``skipped_days``.
    """
    days = InputFolder(spark, data_dir).day_archive()
    feature_cols = numeric_features(days)
    skip_counts = days.agg(
        F.count("*").alias("n_days"),
        F.count_if(features.has_missing_features(feature_cols)).alias("n_skipped"),
    )
    OutputFolder(spark, output_dir).write("skipped_days", skip_counts)
    return features.assemble_features(days, feature_cols).select(
        *DAY_KEY, *TARGETS, "features"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of the archive's features."""
    days = InputFolder(spark, data_dir).day_archive()
    return features.correlation_matrix(days, numeric_features(days))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's 20 most strongly correlated feature pairs, to identify redundant features."""
    days = InputFolder(spark, data_dir).day_archive()
    return features.top_correlations(days, numeric_features(days))


def index_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each archived day's fault combination as a label index. Writes the reverse mapping to ``class_list``."""
    days = (
        InputFolder(spark, data_dir).day_archive().select(*DAY_KEY, "target_multiclass")
    )
    indexer = LabelIndex.fit(days)
    OutputFolder(spark, output_dir).write("class_list", indexer.table)
    return indexer.index(days, "target_multiclass", "target_multiclass_index")


def index_unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scored multiclass days' labels with the archive's index, mapping unseen labels to one extra class."""
    inputs = InputFolder(spark, data_dir)
    label_counts = class_distribution(
        inputs.scored_days().filter(F.col("task") == "multiclass"),
        "n_rows",
        ["true_label"],
    )
    indexer = LabelIndex.fit(inputs.day_archive())
    is_known = (F.col("label_index") < indexer.size).alias("is_known")
    return indexer.index(label_counts, "true_label", "label_index").select(
        "true_label", "label_index", is_known, "n_rows"
    )


def binary_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archive's features by importance for the binary fault target and mark the top 20 as selected."""
    days = InputFolder(spark, data_dir).day_archive()
    return features.importance_report(
        spark, feature_importances(days, Target.any_fault(), numeric_features(days))
    )


def multiclass_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archive's features by importance for the fault combination target and mark the top 20 as selected."""
    days = InputFolder(spark, data_dir).day_archive()
    target = Target.fault_combination(days)
    return features.importance_report(
        spark, feature_importances(days, target, numeric_features(days))
    )
