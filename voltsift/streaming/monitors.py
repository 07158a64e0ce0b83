"""Streaming jobs that refresh small monitoring reports after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltsift.operators.evaluation import confusion_counts, model_scores
from voltsift.operators.profiling import missing_by_day
from voltsift.schema import MEASUREMENTS, SCORED_DAYS
from voltsift.sources.inputs import InputFolder
from voltsift.sources.tables import OutputFolder
from voltsift.streaming.runner import read_input_stream, publish_totals


def stream_missing_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``missing_profile`` with missing counts and value ranges per day and channel. State is one row per day."""
    outputs = OutputFolder(spark, output_dir)
    readings_df = read_input_stream(
        InputFolder(spark, data_dir), outputs, "meter_readings", MEASUREMENTS
    )
    return publish_totals(outputs, "missing_profile", missing_by_day(readings_df))


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``model_metrics`` with each model's cumulative metrics. State holds the confusion matrices."""
    outputs = OutputFolder(spark, output_dir)
    model_keys = ("task", "model")
    confusion_df = confusion_counts(
        read_input_stream(
            InputFolder(spark, data_dir), outputs, "scored_days", SCORED_DAYS
        ),
        model_keys,
    )

    def compute_metrics(counts_df: DataFrame) -> DataFrame:
        return model_scores(counts_df, model_keys).select(
            *model_keys, "n_scored", "accuracy", "f1", "mcc"
        )

    return publish_totals(outputs, "model_metrics", confusion_df, compute_metrics)
