"""Parses one sheet of each xlsx file into rows of raw cells on the executors.

Only decompression and XML parsing run in Python. Cell values are interpreted downstream in Spark SQL.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXT, NUMBER, OTHER = "text", "number", "other"
UNREADABLE_FILE = "unreadable_file"
MISSING_SHEET = "missing_sheet"

_SHEET_ROW_SCHEMA = (
    "file_name string, problem string, counts_from_1904 boolean, sheet_row int,"
    " cells array<struct<kind: string, content: string>>"
)
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_ROWS_PER_BATCH = 10_000
_MIN_FILES_PER_TASK = 200


def read_sheet_rows(workbooks_df: DataFrame, sheet_name: str, width: int) -> DataFrame:
    """Read the first ``width`` cells of each non-blank row below the header of ``sheet_name``; blank cells are null.

    Each file also yields a status row with a null ``sheet_row``, whose ``problem`` holds the failure reason, if any.
    A file is parsed in full or not at all; the format limits a sheet to about a million rows.
    """
    schema = StructType.fromDDL(_SHEET_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for file_name, file_bytes in zip(*batch.columns, strict=True):
                rows += [
                    {"file_name": file_name.as_py(), **row}
                    for row in _parse_workbook(file_bytes.as_py(), sheet_name, width)
                ]
                if len(rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return _repartition_files(
        workbooks_df.select("file_name", "file_bytes")
    ).mapInArrow(parse_batches, schema)


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Increase parallelism: Spark sizes partitions by bytes, which leaves cores idle on small, slow-to-parse files."""
    num_partitions = min(
        files_df.sparkSession.sparkContext.defaultParallelism,
        files_df.count() // _MIN_FILES_PER_TASK,
    )
    return (
        files_df.repartition(num_partitions, "file_name")
        if num_partitions > files_df.rdd.getNumPartitions()
        else files_df
    )


def _parse_workbook(file_bytes: bytes, sheet_name: str, width: int) -> list[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(file_bytes)) as archive:
            workbook_part = _read_relationships(archive, "")["officeDocument"]
            workbook = ElementTree.fromstring(archive.read(workbook_part))
            rels = _read_relationships(archive, workbook_part)
            sheets = [
                sheet
                for sheet in workbook.iterfind("{*}sheets/{*}sheet")
                if sheet.get("name") == sheet_name
            ]
            if not sheets:
                return [{"problem": MISSING_SHEET}]
            rel_id = {
                key.rpartition("}")[2]: value for key, value in sheets[0].items()
            }["id"]
            uses_1904_epoch = any(
                props.get("date1904") in ("1", "true")
                for props in workbook.iterfind("{*}workbookPr")
            )
            shared_strings = []
            if "sharedStrings" in rels:
                shared_strings = [
                    _visible_text(item)
                    for item in _iter_elements(archive, rels["sharedStrings"], "si")
                ]
            rows, row_number = [{"problem": None}], 0
            for row in _iter_elements(archive, rels[rel_id], "row"):
                row_number = int(row.get("r", row_number + 1))
                cells = _parse_row_cells(row, shared_strings, width)
                if row_number > 1 and any(cells):
                    rows.append(
                        {
                            "counts_from_1904": uses_1904_epoch,
                            "sheet_row": row_number,
                            "cells": cells,
                        }
                    )
            return rows
    except _CORRUPT_FILE_ERRORS:
        return [{"problem": UNREADABLE_FILE}]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    directory, name = posixpath.split(part)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_row_cells(
    row: Element, shared_strings: list[str], width: int
) -> list[tuple[str, str] | None]:
    cells, column_index = [None] * width, -1
    for cell in row.iterfind("{*}c"):
        column_letters = cell.get("r", "").rstrip("0123456789")
        if len(column_letters) > 1:
            break
        column_index = (
            ord(column_letters.upper()) - ord("A")
            if column_letters
            else column_index + 1
        )
        if column_index < width:
            kind, content = _parse_cell(cell, shared_strings)
            cells[column_index] = (kind, content) if content.strip(" ") else None
    return cells


def _parse_cell(cell: Element, shared_strings: list[str]) -> tuple[str, str]:
    raw_value = cell.findtext("{*}v", "")
    match cell.get("t", "n"):
        case "n":
            return NUMBER, raw_value
        case "s":
            return TEXT, raw_value and shared_strings[int(raw_value)]
        case "inlineStr":
            return TEXT, "".join(map(_visible_text, cell.iterfind("{*}is")))
        case "str" | "d":
            return TEXT, raw_value
        case _:
            return OTHER, raw_value


def _visible_text(item: Element) -> str:
    """Extract plain text or rich text runs, excluding phonetic hints, which the sheet does not display."""
    text = "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in item.iterfind(path)
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
