"""Jobs that join readings with fault reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.operators import coverage, intervals, pairing, sampling
from voltsift.operators.labeling import (
    count_by_label,
    build_fault_segments,
    build_fault_timeline,
    label_readings,
)
from voltsift.operators.profiling import class_distribution
from voltsift.operators.range_join import IntervalLookup
from voltsift.plans.ingest import store_converted_delivery, store_workbook_reports
from voltsift.schema import MEASUREMENTS, TARGETS
from voltsift.session import run_concurrently
from voltsift.sources.inputs import READING_KEY, InputFolder, with_origin
from voltsift.sources.tables import OutputFolder


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest reading timestamps across all meters."""
    return intervals.time_bounds(InputFolder(spark, data_dir).measurements())


def resolve_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert complete fault reports to half-open intervals, filling null bounds from the readings' time range."""
    inputs = InputFolder(spark, data_dir)
    return intervals.resolve_intervals(inputs.fault_log(), inputs.measurements())


def fault_combination_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disjoint periods of each fault combination per metering point. Unbounded ends are null."""
    return intervals.restore_open_ends(
        build_fault_segments(InputFolder(spark, data_dir).fault_log())
    )


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reading to every fault interval that contains it."""
    inputs = InputFolder(spark, data_dir)
    return pairing.interval_join(inputs.measurements(), inputs.fault_log())


def label_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with its active fault codes, a binary fault flag and a fault combination label."""
    inputs = InputFolder(spark, data_dir)
    return label_readings(
        inputs.measurements(), build_fault_timeline(inputs.fault_log())
    )


def reading_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per fault combination, ordered by class."""
    inputs = InputFolder(spark, data_dir)
    return _count_readings_by_class(
        inputs.measurements(), build_fault_timeline(inputs.fault_log())
    )


def label_raw_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label a raw delivery's readings using the depots' fault workbooks.

    Writes the prepared readings, the fault log, their quarantine tables and ``reading_classes``.
    """
    outputs = OutputFolder(spark, output_dir)
    prepared, timeline = ingest_delivery(InputFolder(spark, data_dir), outputs)
    outputs.write("reading_classes", _count_readings_by_class(prepared, timeline))
    return label_readings(prepared.drop("elektromer", "in_sample"), timeline)


def stratified_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a deterministic 10% sample stratified by fault flag. Writes ``sample`` and ``sample_classes``."""
    inputs = InputFolder(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    fractions = dict.fromkeys((0, 1), sampling.SAMPLE_FRACTION)
    labelled = label_readings(
        with_origin(inputs.measurements()), build_fault_timeline(inputs.fault_log())
    )
    sampled_readings = sampling.stratified_sample(labelled, READING_KEY, fractions)
    sample = outputs.write(
        "sample", sampled_readings.select(*MEASUREMENTS, "target_binary")
    )
    outputs.write(
        "sample_classes", class_distribution(sample, "n_sampled", ["target_binary"])
    )
    return sample


def sample_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and sampled readings per fault combination, to check that rare classes are represented."""
    inputs = InputFolder(spark, data_dir)
    count_aggregates = sampling.sample_sizes(sampling.is_sampled(READING_KEY))
    readings = with_origin(inputs.measurements())
    timeline = build_fault_timeline(inputs.fault_log())
    return count_by_label(readings, timeline, count_aggregates).orderBy(*TARGETS)


def fault_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct report against the readings and the fault catalog, returning its first failed check."""
    inputs = InputFolder(spark, data_dir)
    return coverage.audit_reports(
        inputs.fault_log(), inputs.measurements(), inputs.fault_catalog()
    )


def fault_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and days covered by each fault report, to identify reports that match no readings."""
    inputs = InputFolder(spark, data_dir)
    return coverage.report_coverage(inputs.fault_log(), inputs.measurements())


def fault_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fault type with its description and counts of reports, readings, days and metering points."""
    inputs = InputFolder(spark, data_dir)
    return coverage.fault_type_summary(
        inputs.fault_log(), inputs.measurements(), inputs.fault_catalog()
    )


def ingest_delivery(
    inputs: InputFolder, outputs: OutputFolder
) -> tuple[DataFrame, IntervalLookup]:
    """Validate both raw inputs, write them concurrently, and return the prepared readings and fault timeline."""
    raw = inputs.raw_readings()
    workbooks = inputs.fault_workbooks()
    prepared, timeline = run_concurrently(
        inputs.spark,
        [
            lambda: store_converted_delivery(raw, outputs),
            lambda: build_fault_timeline(store_workbook_reports(workbooks, outputs)),
        ],
    )
    return prepared, timeline


def _count_readings_by_class(
    readings: DataFrame, timeline: IntervalLookup
) -> DataFrame:
    return count_by_label(readings, timeline, {"n_readings": F.count("*")}).orderBy(
        *TARGETS
    )
