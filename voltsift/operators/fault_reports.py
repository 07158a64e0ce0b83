"""Parsing and validation of manually entered fault reports from text exports and Excel workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.functions.parsing import (
    blank_to_null,
    parse_integer_code,
    local_date_to_iso,
    excel_serial_to_timestamp,
    parse_timestamp,
)
from voltsift.schema import FAULT_REPORTS, SchemaError
from voltsift.sources.xlsx import NUMBER, TEXT, read_sheet_rows

# Worksheet names that the depots use for fault reports and fault types.
FAULT_SHEET = "Evidencia poruch"
FAULT_TYPE_SHEET = "Typy poruch"
# Format of the dates entered manually at the depots, e.g. 14.3.2024.
LOCAL_DATE_FORMAT = "d.M.yyyy"

_STATUSES = OK, INCOMPLETE, UNREADABLE = "ok", "incomplete", "unreadable"
ORIGINAL_TEXT_COLUMNS = tuple(f"{name}_text" for name in FAULT_REPORTS)
_RAW_CELL_COLUMNS = ("counts_from_1904", "cells")


def rename_columns_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the leading columns by position, regardless of their headers, and drop the rest."""
    n_extra = len(df.columns) - len(names)
    if n_extra < 0:
        raise SchemaError(f"expected at least {len(names)} columns, found {df.columns}")
    return df.toDF(*names, *["_surplus"] * n_extra).select(*names)


def drop_incomplete(reports: DataFrame) -> DataFrame:
    """Drop reports with a null metering point or fault type. Start and end times may be null."""
    return reports.filter(F.isnotnull("eic") & F.isnotnull("fault_type"))


def parse_exported_reports(
    export: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Parse the first four columns of a text export and add a validation status, keeping the original text."""
    raw = rename_columns_by_position(export, ORIGINAL_TEXT_COLUMNS).select(
        [F.col(name).cast("string") for name in ORIGINAL_TEXT_COLUMNS]
    )
    _, start, end, code = map(F.col, ORIGINAL_TEXT_COLUMNS)
    return _add_status(
        raw,
        parse_timestamp(start, date_format),
        parse_timestamp(end, date_format),
        parse_integer_code(code),
    )


def read_fault_sheet(workbooks: DataFrame) -> DataFrame:
    """Read the raw cells of each workbook's fault report sheet."""
    return read_sheet_rows(workbooks, FAULT_SHEET, width=len(FAULT_REPORTS))


def read_fault_type_sheet(workbooks: DataFrame) -> DataFrame:
    """Read the raw cells of each workbook's fault type sheet."""
    return read_sheet_rows(workbooks, FAULT_TYPE_SHEET, width=2)


def parse_workbook_reports(
    sheet_rows: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Parse and validate the output of :func:`read_fault_sheet`. Timestamp and code cells may be numeric or text.

    File-level rows pass through with their ``problem`` and a null status.
    """
    cells = [F.col("cells")[index] for index in range(len(FAULT_REPORTS))]
    raw = sheet_rows.withColumns(
        {
            name: cell["content"]
            for name, cell in zip(ORIGINAL_TEXT_COLUMNS, cells, strict=True)
        }
    )
    _, start, end, code = cells
    parsed = _add_status(
        raw,
        _parse_timestamp_cell(start, date_format),
        _parse_timestamp_cell(end, date_format),
        _parse_code_cell(code),
    )
    return parsed.withColumn(
        "status", F.when(F.isnotnull("sheet_row"), F.col("status"))
    ).drop(*_RAW_CELL_COLUMNS)


def audit_workbooks(parsed: DataFrame) -> DataFrame:
    """Return each file's ``problem`` and report counts by status from the output of :func:`parse_workbook_reports`."""
    counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in _STATUSES
    ]
    return parsed.groupBy("file_name").agg(F.max("problem").alias("problem"), *counts)


def parse_workbook_fault_types(sheet_rows: DataFrame) -> DataFrame:
    """Parse codes and descriptions from the output of :func:`read_fault_type_sheet`. Invalid cells become null."""
    code = F.col("cells")[0]
    description = F.col("cells")[1]
    return sheet_rows.filter(F.isnotnull("sheet_row")).select(
        "file_name",
        "sheet_row",
        _parse_code_cell(code).alias("fault_type"),
        F.when(description["kind"] == TEXT, description["content"]).alias(
            "description"
        ),
    )


def get_rejected_files(sheet_rows: DataFrame) -> DataFrame:
    """Return the workbooks that could not be opened or are missing the sheet, with the reason."""
    return sheet_rows.filter(F.isnotnull("problem")).select("file_name", "problem")


def get_valid_reports(parsed: DataFrame) -> DataFrame:
    """Return the complete, successfully parsed reports as a fault log."""
    return parsed.filter(F.col("status") == OK).drop(
        "status", "problem", *ORIGINAL_TEXT_COLUMNS
    )


def unreadable_reports(parsed: DataFrame) -> DataFrame:
    """Return the original text of reports with an unparseable timestamp or code, for manual correction."""
    return parsed.filter(F.col("status") == UNREADABLE).drop(
        "status", "problem", *FAULT_REPORTS
    )


def deduplicate_reports(
    parsed: DataFrame, sources: Sequence[str], date_format: str
) -> DataFrame:
    """Deduplicate valid reports, counting their rows per ``source`` and those that use the local date format."""
    _, start, end, _ = (
        local_date_to_iso(F.col(name), date_format) for name in ORIGINAL_TEXT_COLUMNS
    )
    valid_reports = parsed.filter(F.col("status") == OK).withColumn(
        "is_local", start.isNotNull() | end.isNotNull()
    )
    counts = [
        F.count_if(F.col("source") == source).alias(f"n_{source}") for source in sources
    ]
    return valid_reports.groupBy(*FAULT_REPORTS).agg(
        *counts, F.count_if("is_local").alias("n_local")
    )


def _add_status(raw: DataFrame, start: Column, end: Column, code: Column) -> DataFrame:
    eic, start_text, end_text, code_text = (
        blank_to_null(F.col(name)) for name in ORIGINAL_TEXT_COLUMNS
    )
    parsed = raw.withColumns(
        {"eic": eic, "fault_start": start, "fault_end": end, "fault_type": code}
    )
    parse_failed = (
        (start_text.isNotNull() & F.isnull("fault_start"))
        | (end_text.isNotNull() & F.isnull("fault_end"))
        | F.isnull("fault_type")
    )
    status = (
        F.when(eic.isNull() | code_text.isNull(), INCOMPLETE)
        .when(parse_failed, UNREADABLE)
        .otherwise(OK)
    )
    return parsed.withColumn("status", status)


def _parse_timestamp_cell(cell: Column, date_format: str | None) -> Column:
    from_number = excel_serial_to_timestamp(
        cell["content"].try_cast("double"), F.col("counts_from_1904")
    )
    from_text = parse_timestamp(cell["content"], date_format)
    return F.when(cell["kind"] == NUMBER, from_number).when(
        cell["kind"] == TEXT, from_text
    )


def _parse_code_cell(cell: Column) -> Column:
    from_text = parse_integer_code(cell["content"])
    from_number = F.coalesce(
        from_text, cell["content"].try_cast("double").try_cast("bigint")
    )
    return F.when(cell["kind"] == NUMBER, from_number).when(
        cell["kind"] == TEXT, from_text
    )
