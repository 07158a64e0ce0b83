"""Table schemas and input schema validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql.types import StructType

# Normalised voltage and current of each of the three phases.
CHANNELS = ("u1_norm", "u2_norm", "u3_norm", "i1_norm", "i2_norm", "i3_norm")
DAY_STATISTICS = ("avg", "max", "min", "skewness", "kurtosis")
READINGS_PER_DAY = 144

DAY_KEY = ("eic", "day")
TARGETS = ("target_binary", "target_multiclass")


def statistic_columns(channels: Sequence[str] = CHANNELS) -> list[str]:
    """Return the column names of the daily statistics, grouped by channel."""
    return [
        f"{channel}_{statistic}" for channel in channels for statistic in DAY_STATISTICS
    ]


_CHANNEL_COLUMNS = dict.fromkeys(CHANNELS, "double")

MEASUREMENTS = {"eic": "string", "t_utc": "timestamp", **_CHANNEL_COLUMNS}
RAW_READINGS = {
    "eic": "string",
    "elektromer": "bigint",
    "t_utc": "bigint",
    **_CHANNEL_COLUMNS,
}
FAULT_REPORTS = {
    "eic": "string",
    "fault_start": "timestamp",
    "fault_end": "timestamp",
    "fault_type": "bigint",
}
DATED_FAULT_REPORTS = {**FAULT_REPORTS, "logged_at": "timestamp"}
FAULT_CATALOG = {"fault_type": "bigint", "description": "string"}
WORKBOOKS = {"file_name": "string", "file_bytes": "binary"}
LABELLED_DAYS = {
    "eic": "string",
    "day": "date",
    "target_binary": "int",
    "target_multiclass": "string",
}
SCORED_DAYS = {
    "run_id": "bigint",
    "task": "string",
    "model": "string",
    "eic": "string",
    "day": "date",
    "true_label": "string",
    "prediction": "string",
}

# Types that can be losslessly upcast to the required type. Timestamps without a time zone are treated as UTC.
_COMPATIBLE_TYPES = {
    "double": {"float"},
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in columns.items()
    )


def require_columns(
    schema: StructType, required: Mapping[str, str], source: str
) -> None:
    """Validate the schema of ``source``, raising one ``SchemaError`` that lists all missing or mistyped columns."""
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = []
    for name, expected_type in required.items():
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif actual_types[name] != expected_type and actual_types[
            name
        ] not in _COMPATIBLE_TYPES.get(expected_type, ()):
            errors.append(
                f"column {name} is {actual_types[name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
