"""Strict parsers for manually entered cells. They return null for invalid input and never infer a format."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltsift.functions.times import SECONDS_PER_DAY

_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?\z"
_TIME_DEFAULTS = "0000-00-00 00:00:00Z"
# Regex for each supported field of a local date format.
_DATE_FIELD_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}
_DECIMAL_PATTERN = r"\A([+-]?[0-9]+)(\.[0-9]+)?\z"

# Excel serial dates for 1970-01-01 in both date systems, and for the nonexistent 1900-02-29,
# which the 1900 system counts as a real day.
_UNIX_EPOCH_1900 = 25_569
_UNIX_EPOCH_1904 = 24_107
_EXCEL_1900_LEAP_DAY_SERIAL = 60
_LAST_SECOND_OF_9999 = 253_402_300_799


def blank_to_null(text: Column) -> Column:
    """Replace empty and space-only strings with null, leaving other values unchanged."""
    return F.when(F.trim(text) != "", text)


def local_date_to_iso(text: Column, date_format: str) -> Column:
    """Rewrite a leading date in ``date_format`` (e.g. ``d.M.yyyy``) as ``YYYY-MM-DD``; return null if there is none."""
    parts = re.split("(y+|M+|d+)", date_format)
    field_order = [field[0] for field in parts[1::2] if field in _DATE_FIELD_PATTERNS]
    if len(parts) != 7 or set(field_order) != set("yMd"):
        raise ValueError(
            f"{date_format!r} must hold yyyy, M or MM, and d or dd, once each"
        )
    date_pattern = "".join(
        (
            f"({_DATE_FIELD_PATTERNS[part]})"
            if part in _DATE_FIELD_PATTERNS
            else re.escape(part)
        )
        for part in parts
    )
    pattern = rf"(?s)\A{date_pattern}(.*)\z"
    trimmed = F.trim(text)
    year, month, day = (
        F.regexp_extract(trimmed, pattern, field_order.index(symbol) + 1)
        for symbol in "yMd"
    )
    iso_date = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(
        trimmed.rlike(pattern),
        F.concat(iso_date, F.regexp_extract(trimmed, pattern, 4)),
    )


def parse_timestamp(text: Column, date_format: str | None = None) -> Column:
    """Parse a ``YYYY-MM-DD`` or ``date_format`` date, with optional ``HH:MM`` or ``HH:MM:SS``, as a UTC timestamp."""
    trimmed = (
        F.coalesce(local_date_to_iso(text, date_format), F.trim(text))
        if date_format
        else F.trim(text)
    )
    padded = F.concat(trimmed, F.substr(F.lit(_TIME_DEFAULTS), F.length(trimmed) + 1))
    return F.when(trimmed.rlike(_TIMESTAMP_PATTERN), padded.try_cast("timestamp"))


def excel_serial_to_timestamp(serial: Column, is_1904_system: Column) -> Column:
    """Convert an Excel serial date to a UTC timestamp, rounded to the nearest second."""
    epoch = (
        F.when(is_1904_system, _UNIX_EPOCH_1904)
        .when(serial >= _EXCEL_1900_LEAP_DAY_SERIAL + 1, _UNIX_EPOCH_1900)
        .when(serial < _EXCEL_1900_LEAP_DAY_SERIAL, _UNIX_EPOCH_1900 - 1)
    )
    seconds = F.round(serial * SECONDS_PER_DAY) - epoch.cast("double") * SECONDS_PER_DAY
    return F.when(
        (serial >= 0) & (seconds <= _LAST_SECOND_OF_9999),
        F.timestamp_seconds(seconds.cast("bigint")),
    )


def parse_integer_code(text: Column) -> Column:
    """Parse a plain decimal string such as ``02`` or ``2.7`` as an integer, truncating toward zero."""
    return F.regexp_extract(F.trim(text), _DECIMAL_PATTERN, 1).try_cast("bigint")
