"""Jobs that ingest delivered files into typed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.operators import deliveries, fault_reports
from voltsift.operators.fault_reports import LOCAL_DATE_FORMAT
from voltsift.operators.joins import stack
from voltsift.operators.sampling import is_sampled
from voltsift.schema import FAULT_REPORTS, RAW_READINGS
from voltsift.session import materialize
from voltsift.sources.inputs import (
    READING_KEY,
    InputFolder,
    validate_file_schemas,
    with_origin,
)
from voltsift.sources.tables import OutputFolder

log = logging.getLogger(__name__)

DELIVERY_TABLE = "converted_delivery"


class DeliveryRejectedError(ValueError):
    """Raised when an entire delivery is rejected because some timestamps are not whole microseconds."""


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored readings with schema validation, excluding the device serial number."""
    return InputFolder(spark, data_dir).measurements()


def truncate_nanosecond_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the delivery's timestamps to microseconds and report the nanoseconds lost in each row."""
    return deliveries.truncate_timestamps_with_loss(
        InputFolder(spark, data_dir).raw_readings()
    )


def prepare_readings_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The delivery with microsecond timestamps, stored once; rows that would lose digits are quarantined."""
    raw_readings = InputFolder(spark, data_dir).raw_readings()
    return store_converted_delivery(raw_readings, OutputFolder(spark, output_dir)).drop(
        "in_sample"
    )


def admit_raw_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raise_on_refusal: bool = False,
) -> DataFrame:
    """Publish the delivery whole, or not at all if any time would lose digits; returns a receipt per device.

    An admitted delivery is written once, to ``published_readings``. The receipt goes to ``delivery_receipt`` either
    way. A refusal shows in its column ``admitted`` and is logged, or with ``raise_on_refusal`` ends the job.
    """
    inputs = InputFolder(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    raw_readings = inputs.raw_readings()
    validate_file_schemas(spark, raw_readings.inputFiles(), RAW_READINGS)
    loss_by_device = materialize(deliveries.precision_loss_by_device(raw_readings))
    n_lossy_devices, n_lossy_rows = (
        loss_by_device.filter("n_lossy > 0").agg(F.count("*"), F.sum("n_lossy")).first()
    )
    if is_accepted := not n_lossy_devices:
        outputs.table("published_readings").write_once(
            deliveries.convert_or_fail(raw_readings)
        )
    status_cols = {
        "admitted": F.lit(is_accepted),
        "n_published": F.col("n_rows") * int(is_accepted),
    }
    audit_df = outputs.write(
        "delivery_receipt", loss_by_device.withColumns(status_cols)
    )
    if not is_accepted:
        message = f"delivery refused: {n_lossy_rows} times of {n_lossy_devices} devices would lose digits"
        if raise_on_refusal:
            raise DeliveryRejectedError(
                f"{message}; see {outputs.location('delivery_receipt')}"
            )
        log.warning(message)
    return audit_df


def coerce_fault_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Parse the text export into typed columns, marking each row ``ok``, ``incomplete`` or ``unreadable``.

    Writes the valid rows to ``sheet_fault_log`` and the raw text of the unreadable ones to ``quarantined_sheet_rows``.
    Dates are parsed as ``YYYY-MM-DD``, and also with a ``date_format`` such as ``d.M.yyyy`` if one is given.
    """
    parsed_reports = fault_reports.parse_exported_reports(
        InputFolder(spark, data_dir).fault_sheet(), date_format
    )
    OutputFolder(spark, output_dir).write_all(
        sheet_fault_log=fault_reports.get_valid_reports(parsed_reports),
        quarantined_sheet_rows=fault_reports.unreadable_reports(parsed_reports),
    )
    return parsed_reports.select(*FAULT_REPORTS, "status")


def ingest_fault_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all workbooks into one typed fault log, recording each report's source file and row."""
    return store_workbook_reports(
        InputFolder(spark, data_dir).fault_workbooks(), OutputFolder(spark, output_dir)
    )


def ingest_fault_type_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all workbooks' fault-type sheets into one table. ``files_without_types`` lists the files that have none."""
    sheet_rows = materialize(
        fault_reports.read_fault_type_sheet(
            InputFolder(spark, data_dir).fault_workbooks()
        )
    )
    OutputFolder(spark, output_dir).write(
        "files_without_types", fault_reports.get_rejected_files(sheet_rows)
    )
    return fault_reports.parse_workbook_fault_types(sheet_rows)


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's rejection reason or valid report count, as feedback for the depot that sent it."""
    sheet_rows = fault_reports.read_fault_sheet(
        InputFolder(spark, data_dir).fault_workbooks()
    )
    return fault_reports.audit_workbooks(
        fault_reports.parse_workbook_reports(sheet_rows)
    )


def consolidate_fault_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_format: str = LOCAL_DATE_FORMAT,
) -> DataFrame:
    """Union and deduplicate the reports from the fault log, text export and workbooks, with occurrence counts.

    Date strings may also use ``date_format``. Writes ``fault_register``, which can serve as a fault log,
    ``unreadable_reports`` with their source and original text, and ``rejected_workbooks``.
    """
    inputs = InputFolder(spark, data_dir)
    fault_log = inputs.fault_log()
    fault_sheet = inputs.fault_sheet()
    workbooks = inputs.fault_workbooks()
    sources = {
        "log": fault_reports.drop_incomplete(fault_log).withColumn(
            "status", F.lit(fault_reports.OK)
        ),
        "sheet": fault_reports.parse_exported_reports(fault_sheet, date_format),
        "workbook": fault_reports.parse_workbook_reports(
            fault_reports.read_fault_sheet(workbooks), date_format
        ),
    }
    parsed_reports = materialize(
        stack(*[df.withColumn("source", F.lit(name)) for name, df in sources.items()])
    )
    tables = OutputFolder(spark, output_dir).write_all(
        fault_register=fault_reports.deduplicate_reports(
            parsed_reports, list(sources), date_format
        ),
        unreadable_reports=fault_reports.unreadable_reports(parsed_reports),
        rejected_workbooks=fault_reports.get_rejected_files(parsed_reports),
    )
    return tables["fault_register"]


def store_converted_delivery(
    raw_readings: DataFrame, outputs: OutputFolder
) -> DataFrame:
    """Write ``converted_delivery`` unless a previous write completed, and return its converted readings.

    A single scan writes both partitions: ``lossy=false`` for converted rows and ``lossy=true`` for quarantined rows.
    The ``in_sample`` flag is computed in the same pass, while each row's position in the source files is still known.
    """
    flagged_readings = (
        with_origin(raw_readings)
        .withColumn("in_sample", is_sampled(READING_KEY))
        .drop("origin")
    )
    converted_delivery = outputs.table(DELIVERY_TABLE).write_once(
        deliveries.convert_and_flag(flagged_readings), folders_by=["lossy"]
    )
    return deliveries.split_flagged(converted_delivery)[0]


def read_converted_delivery(outputs: OutputFolder) -> tuple[DataFrame, DataFrame]:
    """Read ``converted_delivery`` and return the converted readings and the quarantined rows in their raw form."""
    return deliveries.split_flagged(
        outputs.table(DELIVERY_TABLE).read().drop("in_sample")
    )


def store_workbook_reports(workbooks: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write ``workbook_fault_log``, ``quarantined_reports`` and ``rejected_workbooks``, and return the fault log."""
    parsed_reports = materialize(
        fault_reports.parse_workbook_reports(fault_reports.read_fault_sheet(workbooks))
    )
    tables = outputs.write_all(
        workbook_fault_log=fault_reports.get_valid_reports(parsed_reports),
        quarantined_reports=fault_reports.unreadable_reports(parsed_reports),
        rejected_workbooks=fault_reports.get_rejected_files(parsed_reports),
    )
    return tables["workbook_fault_log"]
