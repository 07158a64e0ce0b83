"""Tests for delivery validation, drift detection and fault report consolidation. All data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    INF,
    NAN,
    to_raw_readings,
    parse_utc,
    make_day_readings,
    make_df,
    make_report,
    make_sheet_xml,
    make_workbook,
    write_part,
)
from tests.comparing import assert_matches_sql, assert_same_rows, rows, run_sql
from voltsift.functions.parsing import parse_timestamp
from voltsift.operators.drift import channel_drift
from voltsift.operators.fault_reports import FAULT_SHEET
from voltsift.plans import ingest, ingest_sql
from voltsift.schema import FAULT_REPORTS, RAW_READINGS, WORKBOOKS
from voltsift.sources.tables import OutputFolder

SHEET_SCHEMA = dict.fromkeys("abcd", "string")


def test_publishing_lossless_delivery_is_idempotent(spark, tmp_path):
    raw_rows = [
        *to_raw_readings(make_day_readings("A", "2024-01-01", [1.0, NAN])),
        [None] * 9,
    ]
    write_part(tmp_path, "raw_readings", RAW_READINGS, raw_rows)
    outputs = OutputFolder(spark, str(tmp_path / "out"))
    for _ in range(2):
        receipt_df = ingest.admit_raw_delivery(
            spark, str(tmp_path), outputs.path, raise_on_refusal=True
        )
    assert_same_rows(
        rows(receipt_df),
        [("A", 1, 2, 0, None, None, True, 2), (None, None, 1, 0, None, None, True, 1)],
    )
    assert_matches_sql(
        outputs.table("published_readings").read(),
        ingest_sql.LOSSLESS_DELIVERY,
        str(tmp_path),
    )
    (parquet_path,) = tmp_path.glob("out/published_readings/*/*.parquet")
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "SNAPPY"


def test_rejected_delivery_writes_only_receipt(spark, awkward_data, tmp_path):
    with pytest.raises(ingest.DeliveryRejectedError, match="would lose digits"):
        ingest.admit_raw_delivery(
            spark, awkward_data, str(tmp_path), raise_on_refusal=True
        )
    assert [table_dir.name for table_dir in tmp_path.iterdir()] == ["delivery_receipt"]
    receipt_df = OutputFolder(spark, str(tmp_path)).table("delivery_receipt").read()
    assert_matches_sql(receipt_df, ingest_sql.DELIVERY_RECEIPT, awkward_data)


def test_drift_handles_infinities_signed_zeros_and_empty_samples(spark):
    schema = dict.fromkeys(["zeros", "endless", "lacking", "empty"], "double")
    baseline_df = make_df(spark, schema, [(0.0, INF, 1.0, None), (0.0, INF, 2.0, NAN)])
    delivery_df = make_df(
        spark,
        schema,
        [(-0.0, 1.0, NAN, None), (5.0, INF, None, None), (-0.0, -INF, None, None)],
    )
    expected = [("zeros", 2, 3, 1 / 3, 0.0, 1 / 3), ("endless", 2, 3, 2 / 3, 0.0, 0.0)]
    expected += [("lacking", 2, 0, None, None, None), ("empty", 0, 0, None, None, None)]
    assert_same_rows(
        rows(channel_drift(baseline_df, delivery_df, list(schema))), expected
    )


def test_parses_local_date_formats_strictly(spark):
    expected_by_cell = {
        "3.4.2024": "2024-04-03",
        " 14.03.2024 08:10 ": "2024-03-14 08:10",
        "29.2.2024T08:10:30": "2024-02-29 08:10:30",
        "2024-03-05": "2024-03-05",
        **dict.fromkeys(
            [
                "30.2.2024",
                "03/2024",
                "003.4.2024",
                "3. 4. 2024",
                "3.4.24",
                "3.4.20245",
                "3.4.2024 8:10",
            ]
        ),
    }
    parsed_df = make_df(spark, {"cell": "string"}, zip(expected_by_cell)).select(
        "cell", parse_timestamp(F.col("cell"), "d.M.yyyy")
    )
    assert dict(rows(parsed_df)) == {
        cell: parse_utc(timestamp) for cell, timestamp in expected_by_cell.items()
    }
    assert rows(
        spark.range(1).select(parse_timestamp(F.lit("04/03/2024"), "MM/dd/yyyy"))
    ) == [(parse_utc("2024-04-03"),)]
    with pytest.raises(ValueError, match="must hold"):
        parse_timestamp(F.lit(""), "d.M.yy")


def test_consolidates_fault_reports_from_all_sources(spark, tmp_path):
    shared_report = make_report("A", "2024-04-03", None, 2)
    workbook_rows = [
        ("A", 45385, None, 2),
        ("A", "03.04.2024", None, 2),
        ("B", "?", None, 1),
    ]
    workbook_bytes = make_workbook({FAULT_SHEET: make_sheet_xml(workbook_rows)})
    log_rows = [
        shared_report,
        shared_report,
        make_report("A ", None, None, 2),
        make_report(None, None, None, 1),
    ]
    write_part(tmp_path, "fault_log", FAULT_REPORTS, log_rows)
    sheet_rows = [
        ("A", "3.4.2024", " ", "2.0"),
        ("A", None, "30.2.2024", "2"),
        ("A", "", "", ""),
    ]
    write_part(tmp_path, "fault_sheet", SHEET_SCHEMA, sheet_rows)
    write_part(
        tmp_path,
        "fault_workbooks",
        WORKBOOKS,
        [("good.xlsx", workbook_bytes), ("cut.xlsx", workbook_bytes[:50])],
    )
    outputs = OutputFolder(spark, str(tmp_path / "out"))
    consolidated_df = ingest.consolidate_fault_reports(
        spark, str(tmp_path), outputs.path
    )
    assert_same_rows(
        rows(consolidated_df),
        [(*shared_report, 2, 1, 2, 2), ("A ", None, None, 2, 1, 0, 0, 0)],
    )
    quarantine_df = outputs.table("unreadable_reports").read()
    unreadable_df = quarantine_df.select(
        "source", "file_name", "fault_start_text", "fault_end_text"
    )
    assert_same_rows(
        rows(unreadable_df),
        [("sheet", None, None, "30.2.2024"), ("workbook", "good.xlsx", "?", None)],
    )
    assert [name for name, _ in rows(outputs.table("rejected_workbooks").read())] == [
        "cut.xlsx"
    ]
    status_df = ingest.coerce_fault_sheet(
        spark, str(tmp_path), date_format="d.M.yyyy"
    ).select("status")
    assert rows(status_df) == [("ok",), ("unreadable",), ("incomplete",)]


def test_splits_fault_sheet_into_log_and_quarantine(spark, tiny_data, tmp_path):
    statuses = [
        row[-1]
        for row in rows(ingest.coerce_fault_sheet(spark, tiny_data, str(tmp_path)))
    ]
    outputs = OutputFolder(spark, str(tmp_path))
    sheet_records = run_sql("FROM fault_sheet", tiny_data).to_pylist()
    valid_rows_sql = f"SELECT * EXCLUDE (status) FROM ({ingest_sql.TYPED_FAULT_SHEET}) WHERE status = 'ok'"
    assert_matches_sql(
        outputs.table("sheet_fault_log").read(), valid_rows_sql, tiny_data
    )
    raw_rows = [tuple(row.values())[:4] for row in sheet_records]
    unreadable_rows = [
        raw_row
        for raw_row, status in zip(raw_rows, statuses, strict=True)
        if status == "unreadable"
    ]
    assert unreadable_rows
    assert_same_rows(
        rows(outputs.table("quarantined_sheet_rows").read()), unreadable_rows
    )
