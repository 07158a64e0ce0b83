"""Tests for xlsx workbook ingestion. All workbooks, including the corrupt ones, are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.building import parse_utc, make_sheet_xml, make_workbook, write_part
from tests.comparing import assert_matches_sql, assert_same_rows, rows, run_sql
from voltsift.operators.fault_reports import FAULT_SHEET, FAULT_TYPE_SHEET
from voltsift.plans import ingest, ingest_sql, labeling, labeling_sql
from voltsift.schema import WORKBOOKS
from voltsift.sources.tables import OutputFolder


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that ingests files and returns the result rows and a reader for the side tables."""

    def ingest_files(files, job=ingest.ingest_fault_workbooks):
        write_part(tmp_path, "fault_workbooks", WORKBOOKS, files.items())
        outputs = OutputFolder(spark, str(tmp_path / "out"))
        return rows(job(spark, str(tmp_path), outputs.path)), lambda name: rows(
            outputs.table(name).read()
        )

    return ingest_files


def test_parses_timestamps_and_codes_from_numeric_and_text_cells(run):
    sheet = [
        (" A ", 45356.3402777778, 45357, 2, "remark"),
        ("B", " 2024-03-05T08:10:30 ", None, " 02 "),
        (),
        ("C", "  ", "2024-03-05 08:10", -2.7),
        (12345, 1, 61.999999, "2.7"),
        ("D", None, None, 1e16),
    ]
    actual, _ = run({"f": make_workbook({FAULT_SHEET: make_sheet_xml(sheet)})})
    assert sorted(actual) == [
        ("f", 2, " A ", parse_utc("2024-03-05 08:10"), parse_utc("2024-03-06"), 2),
        ("f", 3, "B", parse_utc("2024-03-05 08:10:30"), None, 2),
        ("f", 5, "C", None, parse_utc("2024-03-05 08:10"), -2),
        ("f", 6, "12345", parse_utc("1900-01-01"), parse_utc("1900-03-02"), 2),
        ("f", 7, "D", None, None, 10**16),
    ]


def test_supports_1904_date_system(run):
    actual, _ = run(
        {
            "f": make_workbook(
                {FAULT_SHEET: make_sheet_xml([("A", 0, 43894.5, 1)])}, from_1904=True
            )
        }
    )
    assert actual == [
        ("f", 2, "A", parse_utc("1904-01-01"), parse_utc("2024-03-05 12:00"), 1)
    ]


def test_drops_incomplete_rows_and_quarantines_malformed_rows(run):
    sheet = [
        (None, "still open", None, 1),
        ("A", 45356, 45356, " "),
        ("B", "14.3.2024", None, 1),
        ("C", None, 1e300, 1),
        ("D", None, None, "1+2"),
        ("E", None, None, True),
        ("F", "45356", None, 1),
        ("G", None, None, 1e30),
    ]
    actual, read_table = run({"f": make_workbook({FAULT_SHEET: make_sheet_xml(sheet)})})
    assert actual == []
    quarantined = sorted(read_table("quarantined_reports"))
    assert [row[2] for row in quarantined] == list("BCDEFG")
    assert quarantined[0] == ("f", 4, "B", "14.3.2024", None, "1")


def test_parses_shared_strings_rich_text_escapes_and_cells_without_references(run):
    shared_strings = "<si><r><t>00Z</t></r><r><t>č_x0041__x005F_x0042_</t></r><rPh><t>hint</t></rPh></si><si><t>7</t></si>"
    sheet = '<row/><row><c t="s"><v>0</v></c><c/><c t="s"/><c t="s"><v>1</v></c><c r="AA2"><v>9</v></c></row>'
    actual, _ = run(
        {
            "f": make_workbook(
                {"Template": make_sheet_xml([("X", 1, 1, 1)]), FAULT_SHEET: sheet},
                shared_strings,
            )
        }
    )
    assert actual == [("f", 2, "00ZčA_x0042_", None, None, 7)]


def test_reports_rejected_workbooks_with_reason(run):
    valid_rows = make_sheet_xml([("A", None, None, 1)])
    valid_workbook = make_workbook({FAULT_SHEET: valid_rows})
    actual, read_table = run(
        {
            "good": valid_workbook,
            "no reports": make_workbook({FAULT_SHEET: make_sheet_xml([])}),
            "cut off": valid_workbook[:200],
            "empty": b"",
            "broken late": make_workbook({FAULT_SHEET: valid_rows + "<row>"}),
            "other sheet": make_workbook({"Template": valid_rows}),
        }
    )
    assert [row[0] for row in actual] == ["good"]
    assert dict(read_table("rejected_workbooks")) == {
        "cut off": "unreadable_file",
        "empty": "unreadable_file",
        "broken late": "unreadable_file",
        "other sheet": "missing_sheet",
    }


def test_audit_has_one_row_per_file(spark, tmp_path):
    sheet = make_sheet_xml(
        [
            ("A", None, None, 1),
            ("A", None, None, 2),
            (None, None, None, 1),
            ("A", "?", None, 1),
        ]
    )
    files = {
        "used": make_workbook({FAULT_SHEET: sheet}),
        "blank": make_workbook({FAULT_SHEET: make_sheet_xml([])}),
        "lock": b"?",
    }
    write_part(tmp_path, "fault_workbooks", WORKBOOKS, files.items())
    actual = rows(ingest.workbook_audit(spark, str(tmp_path)))
    assert sorted(actual) == [
        ("blank", None, 0, 0, 0),
        ("lock", "unreadable_file", 0, 0, 0),
        ("used", None, 2, 1, 1),
    ]


def test_ingests_fault_type_sheets(run):
    fault_types = [
        (1, " Low & <slow> "),
        ("2.0", None),
        (" ", " "),
        ("x", "Unknown"),
        (None, 5),
        (1.9, "Again"),
    ]
    files = {
        "f": make_workbook(
            {FAULT_TYPE_SHEET: make_sheet_xml([*fault_types, (None, None, "remark")])}
        ),
        "g": b"?",
    }
    actual, read_table = run(files, ingest.ingest_fault_type_sheets)
    expected = [
        (2, 1, " Low & <slow> "),
        (3, 2, None),
        (5, None, "Unknown"),
        (6, None, None),
        (7, 1, "Again"),
    ]
    assert_same_rows(actual, [("f", *row) for row in expected])
    assert read_table("files_without_types") == [("g", "unreadable_file")]


def test_ingests_xlsx_files_from_nested_directory(spark, tmp_path):
    depot_dir = tmp_path / "my data" / "fault_workbooks" / "depot 1"
    depot_dir.mkdir(parents=True)
    (depot_dir / "a+b.xlsx").write_bytes(
        make_workbook({FAULT_SHEET: make_sheet_xml([("A", None, None, 1)])})
    )
    (depot_dir / "notes.txt").write_text("not a workbook")
    actual = rows(ingest.ingest_fault_workbooks(spark, str(tmp_path / "my data")))
    assert actual == [("depot 1/a+b.xlsx", 2, "A", None, None, 1)]


def test_raw_delivery_labels_match_stored_reading_labels(spark, tiny_data, tmp_path):
    pq.write_table(
        run_sql(ingest_sql.LOSSLESS_DELIVERY, tiny_data),
        tmp_path / "meter_readings.parquet",
    )
    pq.write_table(
        ingest.ingest_fault_workbooks(spark, tiny_data).toArrow(),
        tmp_path / "fault_log.parquet",
    )
    outputs = OutputFolder(spark, str(tmp_path / "out"))
    labelled_df = labeling.label_raw_delivery(spark, tiny_data, outputs.path)
    assert labelled_df.filter("target_binary = 1").count() > 0
    assert_matches_sql(labelled_df, labeling_sql.LABELLED_READINGS, str(tmp_path))
    assert_matches_sql(
        outputs.table("reading_classes").read(),
        labeling_sql.READINGS_PER_CLASS,
        str(tmp_path),
    )
