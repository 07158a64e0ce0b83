"""Jobs that profile the readings as delivered, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.operators import daily, profiling
from voltsift.operators.cleaning import mask_nan
from voltsift.operators.labeling import build_fault_timeline
from voltsift.schema import CHANNELS, MEASUREMENTS
from voltsift.sources.inputs import InputFolder


def first_readings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` earliest readings in a deterministic order, independent of file layout."""
    sort_order = [F.asc_nulls_last(column) for column in ("t_utc", "eic", *CHANNELS)]
    return profiling.top_n_rows(
        InputFolder(spark, data_dir).measurements(), n, sort_order
    ).select("rank", *MEASUREMENTS)


def profile_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing counts, moments, range and approximate quartiles per channel.

    NaN values propagate to the statistics they affect.
    """
    return profiling.describe_channels(InputFolder(spark, data_dir).measurements())


def describe_valid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, range and exact quartiles of each channel's values other than null and NaN."""
    stats = profiling.describe_channels(
        mask_nan(InputFolder(spark, data_dir).measurements()), rank_error=0.0
    )
    return stats.drop("n_missing").withColumnRenamed("n_values", "n_valid")


def channel_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per channel for healthy readings and for each fault combination."""
    inputs = InputFolder(spark, data_dir)
    return profiling.compare_classes(
        inputs.measurements(), build_fault_timeline(inputs.fault_log())
    )


def meter_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metering point's time range, number of complete days and missing value counts per channel."""
    return daily.meter_quality(InputFolder(spark, data_dir).measurements())


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days that reach the expected row count, and those that do so only because duplicates mask gaps."""
    return daily.day_completeness(InputFolder(spark, data_dir).measurements())
