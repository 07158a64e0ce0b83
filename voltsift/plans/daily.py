"""Jobs that aggregate the readings into one row per metering point and UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.operators import daily
from voltsift.operators.cleaning import (
    ChannelLimits,
    fit_limits,
    limits_to_frame,
    mask_nan,
)
from voltsift.operators.fault_reports import drop_incomplete
from voltsift.operators.labeling import build_fault_timeline, label_days
from voltsift.operators.profiling import class_distribution
from voltsift.operators.range_join import IntervalLookup
from voltsift.operators.sampling import is_sampled, training_size
from voltsift.schema import DAY_KEY, TARGETS
from voltsift.session import run_concurrently
from voltsift.sources.inputs import READING_KEY, InputFolder, with_origin
from voltsift.sources.tables import OutputFolder


def daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, min, max, skewness and kurtosis of each uncleaned channel, including incomplete days."""
    return daily.aggregate_daily(
        mask_nan(InputFolder(spark, data_dir).measurements()),
        daily.channel_aggregates(),
    ).drop("last_time")


def daily_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day with the faults that cover any of its readings."""
    return _labelled_days(InputFolder(spark, data_dir)).select(
        *DAY_KEY, "fault_types", *TARGETS
    )


def daily_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete days per fault combination, sorted by class."""
    days = daily.filter_complete_days(_labelled_days(InputFolder(spark, data_dir)))
    return class_distribution(days, "n_days").orderBy(*TARGETS)


def class_attrition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per fault combination at each stage, from readings to usable days, sorted by class.

    Shows the stage at which rare classes are filtered out.
    """
    inputs = InputFolder(spark, data_dir)
    return daily.class_attrition(
        *_readings_timeline_and_limits(inputs, exact=True, for_days=False)
    )


def build_daily_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one labelled feature row per complete day from readings cleaned with approximate quantiles.

    Writes ``daily_profiles``, ``cleaning_limits`` and ``day_classes``.
    """
    outputs = OutputFolder(spark, output_dir)
    days = store_daily_profiles(InputFolder(spark, data_dir), outputs)
    outputs.write("day_classes", class_distribution(days, "n_days"))
    return days


def daily_profiles_exact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one labelled feature row per complete day from readings cleaned with exact quantiles.

    Writes ``daily_profiles`` and ``cleaning_limits``; a rerun overwrites both.
    """
    return store_daily_profiles(
        InputFolder(spark, data_dir), OutputFolder(spark, output_dir), exact=True
    )


def skipped_days_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the healthy and faulty complete days that models skip because a channel is constant after cleaning."""
    days, _ = _profiles_and_limits(InputFolder(spark, data_dir), exact=True)
    return days.groupBy("target_binary").agg(
        F.count("*").alias("n_days"),
        F.count_if(daily.has_constant_channel()).alias("n_skipped"),
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the row count of each study stage, from readings to test days, scanning the readings once."""
    inputs = InputFolder(spark, data_dir)
    reports = inputs.fault_log()
    days = daily.aggregate_daily(
        with_origin(inputs.measurements()),
        {"sampled": F.count_if(is_sampled(READING_KEY))},
    )
    n_days = F.count_if(daily.is_complete())
    class_counts = (
        label_days(days, build_fault_timeline(reports, for_days=True))
        .groupBy("target_binary")
        .agg(
            F.sum("n_samples").alias("n_measurements"),
            F.sum("sampled").alias("n_sample"),
            n_days.alias("n_days"),
            training_size(n_days).alias("n_train"),
            (n_days - training_size(n_days)).alias("n_test"),
        )
    )
    fault_count = drop_incomplete(reports).agg(F.count("*").alias("n_faults"))
    stages = ("n_measurements", "n_faults", "n_sample", "n_days", "n_train", "n_test")
    counts = class_counts.unionByName(fault_count, allowMissingColumns=True)
    return counts.agg(*[F.zeroifnull(F.sum(stage)).alias(stage) for stage in stages])


def store_daily_profiles(
    inputs: InputFolder, outputs: OutputFolder, exact: bool = False
) -> DataFrame:
    """Label, clean and aggregate the stored readings; write the daily profiles and limits, and return the profiles."""
    days, limits = _profiles_and_limits(inputs, exact)
    tables = outputs.write_all(
        daily_profiles=days, cleaning_limits=limits_to_frame(inputs.spark, limits)
    )
    return tables["daily_profiles"]


def _profiles_and_limits(
    inputs: InputFolder, exact: bool
) -> tuple[DataFrame, list[ChannelLimits]]:
    readings, timeline, limits = _readings_timeline_and_limits(
        inputs, exact, for_days=True
    )
    return daily.daily_profiles(readings, timeline, limits), limits


def _readings_timeline_and_limits(
    inputs: InputFolder, exact: bool, for_days: bool
) -> tuple[DataFrame, IntervalLookup, list[ChannelLimits]]:
    readings = inputs.measurements()
    reports = inputs.fault_log()
    timeline, limits = run_concurrently(
        inputs.spark,
        [
            lambda: build_fault_timeline(reports, for_days),
            lambda: fit_limits(readings, exact=exact),
        ],
    )
    return readings, timeline, limits


def _labelled_days(inputs: InputFolder) -> DataFrame:
    return label_days(
        daily.aggregate_daily(inputs.measurements()),
        build_fault_timeline(inputs.fault_log(), for_days=True),
    )
