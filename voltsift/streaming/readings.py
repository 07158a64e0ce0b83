"""Stateless streaming jobs that convert and label readings row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltsift.functions.times import utc_day
from voltsift.operators.deliveries import convert_and_flag, split_flagged
from voltsift.operators.labeling import build_fault_timeline, label_readings
from voltsift.schema import CHANNELS, MEASUREMENTS, RAW_READINGS
from voltsift.sources.inputs import InputFolder
from voltsift.sources.tables import OutputFolder
from voltsift.streaming.runner import append, read_input_stream


def stream_prepare_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming deliveries to ``arrived_readings`` with microsecond timestamps and their UTC date.

    In the same pass, rows that would lose precision are quarantined in the ``lossy=true`` partition. They are
    excluded from the result.
    """
    outputs = OutputFolder(spark, output_dir)
    raw_df = read_input_stream(
        InputFolder(spark, data_dir), outputs, "raw_readings", RAW_READINGS
    )
    flagged_df = convert_and_flag(raw_df).withColumn("day", utc_day("t_utc"))
    prepared_df, _ = split_flagged(
        append(outputs, "arrived_readings", flagged_df, folders_by=["lossy"])
    )
    return prepared_df.select("eic", "elektromer", "t_utc", "day", *CHANNELS)


def stream_label_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming readings to ``labelled_readings``, labelled using the fault log as of the start of the run."""
    inputs = InputFolder(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    reports_df = inputs.fault_log()
    labelled_df = label_readings(
        read_input_stream(inputs, outputs, "meter_readings", MEASUREMENTS),
        build_fault_timeline(reports_df),
    )
    return append(outputs, "labelled_readings", labelled_df)
