"""Conversion of the nanosecond timestamps in raw deliveries to microsecond timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.functions.times import lost_nanos, timestamp_from_nanos


def _loses_precision() -> Column:
    return F.coalesce(lost_nanos(F.col("t_utc")) != 0, F.lit(False))


def truncate_timestamps(raw: DataFrame) -> DataFrame:
    """Truncate ``t_utc`` to a microsecond timestamp, keeping all rows."""
    return raw.withColumn("t_utc", timestamp_from_nanos(F.col("t_utc")))


def truncate_timestamps_with_loss(raw: DataFrame) -> DataFrame:
    """Apply :func:`truncate_timestamps` and add the truncated remainder as ``lost_nanos`` after ``t_utc``."""
    insert_index = raw.columns.index("t_utc") + 1
    remainder = lost_nanos(F.col("t_utc")).alias("lost_nanos")
    return truncate_timestamps(
        raw.select(*raw.columns[:insert_index], remainder, *raw.columns[insert_index:])
    )


def convert_or_fail(raw: DataFrame) -> DataFrame:
    """Every row, converted. The job fails at the first time that would lose digits."""
    error = F.raise_error(
        F.format_string("%d ns is not a whole number of microseconds", "t_utc")
    )
    return truncate_timestamps(
        raw.withColumn(
            "t_utc", F.when(_loses_precision(), error).otherwise(F.col("t_utc"))
        )
    )


def convert_and_flag(raw: DataFrame) -> DataFrame:
    """Convert timestamps and flag precision loss, so that all rows can be written in one pass.

    A ``lossy`` row gets a null ``t_utc`` and keeps the original value in ``t_nanos``.
    """
    flagged = raw.withColumns(
        {
            "t_nanos": F.when(_loses_precision(), F.col("t_utc")),
            "lossy": _loses_precision(),
        }
    )
    return truncate_timestamps(
        flagged.withColumn("t_utc", F.when(~F.col("lossy"), F.col("t_utc")))
    )


def split_flagged(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`convert_and_flag` into converted rows and lossy rows in their original form."""
    # When read without a schema, the flag comes from the partition directory name and is a string.
    is_lossy = F.col("lossy").cast("boolean")
    lossless = flagged.filter(~is_lossy)
    lossy = flagged.filter(is_lossy).withColumn("t_utc", F.col("t_nanos"))
    return lossless.drop("t_nanos", "lossy"), lossy.drop("t_nanos", "lossy")


def precision_loss_by_device(raw: DataFrame) -> DataFrame:
    """Per point and device: its rows, those that would lose digits, and the first and last such time."""
    lossy_time = F.when(_loses_precision(), F.col("t_utc"))
    return raw.groupBy("eic", "elektromer").agg(
        F.count("*").alias("n_rows"),
        F.count(lossy_time).alias("n_lossy"),
        F.min(lossy_time).alias("first_lossy_nanos"),
        F.max(lossy_time).alias("last_lossy_nanos"),
    )
