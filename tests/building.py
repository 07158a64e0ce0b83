"""Helpers for building small test tables and workbooks. All meters, readings and reports are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from voltsift import schema

NAN, INF = float("nan"), float("inf")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def parse_utc(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_epoch_nanos(time: datetime | None) -> int | None:
    return time and (time - EPOCH) // timedelta(microseconds=1) * 1000


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_part(
    data_dir: Path,
    table_name: str,
    columns: Mapping[str, str],
    rows: Iterable[Sequence],
) -> None:
    """Append a Parquet part file to the input table ``table_name``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(columns, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_reading(
    eic: str | None, time: datetime | str | None, value: float | None = 1.0
) -> tuple:
    """Build a reading with the same value on every channel."""
    return (
        eic,
        parse_utc(time) if isinstance(time, str) else time,
        *[value] * len(schema.CHANNELS),
    )


def make_day_readings(
    eic: str | None, day: str, values: Sequence[float | None]
) -> list[tuple]:
    return [
        make_reading(eic, parse_utc(day) + timedelta(minutes=10 * (slot % 144)), value)
        for slot, value in enumerate(values)
    ]


def to_raw_readings(readings: Iterable[tuple]) -> list[tuple]:
    return [(eic, 1, to_epoch_nanos(time), *values) for eic, time, *values in readings]


def make_report(
    eic: str | None, start: str | None, end: str | None, code: int | None
) -> tuple:
    return eic, parse_utc(start), parse_utc(end), code


def make_sheet_xml(rows: Sequence[Sequence]) -> str:
    """Build worksheet XML for a header row followed by ``rows``. Strings are inline and None cells are omitted."""

    def make_cell_xml(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return f'<c r="{address}" t="{"b" if isinstance(value, bool) else "n"}"><v>{value + 0}</v></c>'

    xml_rows = []
    for row_number, row in enumerate([("a", "b", "c", "d"), *rows], 1):
        cells = [
            make_cell_xml(f"{column}{row_number}", value)
            for column, value in zip("ABCDE", row)
            if value is not None
        ]
        xml_rows.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return "".join(xml_rows)


def make_workbook(
    sheets: Mapping[str, str], shared_strings: str = "", from_1904: bool = False
) -> bytes:
    """Build an XLSX file from a mapping of sheet names to row XML."""
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="s{index}"/>' for index, name in enumerate(sheets)
    )
    relationships = "".join(
        f'<Relationship Id="s{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/{index}.xml"/>'
        for index in range(len(sheets))
    )
    relationships += f'<Relationship Id="t" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>'
    workbook_relationship = f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
    properties = f'<workbookPr date1904="{int(from_1904)}"/>'
    parts = {
        "_rels/.rels": f"<Relationships>{workbook_relationship}</Relationships>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>{sheet_entries}</sheets></workbook>',
        "xl/strings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
    }
    for index, rows_xml in enumerate(sheets.values()):
        parts[f"xl/worksheets/{index}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
