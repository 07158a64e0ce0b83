"""Jobs that clip outliers and impute missing values. A channel with no valid values raises an error naming it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.operators import cleaning
from voltsift.operators.cleaning import (
    ChannelLimits,
    fit_limits,
    limits_from_frame,
    limits_to_frame,
)
from voltsift.operators.deliveries import truncate_timestamps
from voltsift.operators.labeling import build_fault_timeline
from voltsift.schema import CHANNELS
from voltsift.session import run_concurrently
from voltsift.sources.inputs import InputFolder
from voltsift.sources.tables import OutputFolder

LIMITS_TABLE = "cleaning_limits"


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's approximate quartiles (rank error within 1%) and 1.5 * IQR outlier fences."""
    return limits_to_frame(
        spark, fit_limits(InputFolder(spark, data_dir).measurements())
    ).drop("median")


def iqr_fences_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's exact quartiles and the outlier fences 1.5 interquartile ranges beyond them."""
    return limits_to_frame(
        spark, fit_limits(InputFolder(spark, data_dir).measurements(), exact=True)
    ).drop("median")


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip outliers and NaN values to the exact IQR fences, preserving nulls."""
    readings = InputFolder(spark, data_dir).measurements()
    return cleaning.clip_outliers(readings, fit_limits(readings, exact=True))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null and NaN values with each channel's exact median, leaving outliers unchanged."""
    readings = InputFolder(spark, data_dir).measurements()
    return cleaning.fill_missing(readings, cleaning.fit_medians(readings, exact=True))


def clean_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip and impute the readings, keeping the original values in ``<channel>_raw``. Writes ``cleaning_limits``."""
    readings = InputFolder(spark, data_dir).measurements()
    limits = fit_limits(readings)
    store_limits(limits, OutputFolder(spark, output_dir))
    return cleaning.clean(
        readings.withColumns(
            {f"{channel}_raw": F.col(channel) for channel in CHANNELS}
        ),
        limits,
    )


def clean_nan_as_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the readings with exact limits, imputing NaN with the median instead of clipping it to the upper fence.

    Writes ``cleaning_limits``.
    """
    readings = cleaning.mask_nan(InputFolder(spark, data_dir).measurements())
    limits = fit_limits(readings, exact=True)
    store_limits(limits, OutputFolder(spark, output_dir))
    return cleaning.clean(readings, limits)


def clean_new_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the delivery with limits fitted on the stored readings, written to and reloaded from ``cleaning_limits``."""
    inputs = InputFolder(spark, data_dir)
    delivery = truncate_timestamps(inputs.raw_readings()).drop("elektromer")
    limits_df = store_limits(
        fit_limits(inputs.measurements(), exact=True), OutputFolder(spark, output_dir)
    )
    return cleaning.clean(delivery, limits_from_frame(limits_df))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the healthy and faulty values that cleaning would change, since clipping can remove a fault's signal."""
    inputs = InputFolder(spark, data_dir)
    readings = inputs.measurements()
    reports = inputs.fault_log()
    timeline, limits = run_concurrently(
        spark,
        [
            lambda: build_fault_timeline(reports),
            lambda: fit_limits(readings, exact=True),
        ],
    )
    impact = cleaning.cleaning_impact(readings, limits, timeline)
    return impact.select("attribute", *impact.drop("attribute").columns)


def store_limits(limits: Sequence[ChannelLimits], outputs: OutputFolder) -> DataFrame:
    """Write the quartiles, fences and medians that a job used."""
    return outputs.write(LIMITS_TABLE, limits_to_frame(outputs.spark, limits))
