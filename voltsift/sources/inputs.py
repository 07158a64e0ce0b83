"""Schema-validating readers for the input tables."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltsift import schema
from voltsift.session import overridden
from voltsift.sources.files import (
    literal_pattern,
    glob_paths,
    one_file_per_schema,
    path_exists,
)

# Uniquely identifies a reading after :func:`with_origin`, even when file names repeat across partitions.
READING_KEY = ("eic", "t_utc", "origin")

# Spark does not support nanosecond timestamps; this makes it read them as longs instead of failing.
_NANOS_AS_LONG_SETTINGS = {"spark.sql.legacy.parquet.nanosAsLong": "true"}


def read_table(
    spark: SparkSession, path: str, required_columns: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet file or directory, validating the required columns and passing any others through."""
    actual_schema = spark.read.parquet(path).schema
    schema.require_columns(actual_schema, required_columns, path)
    expected_schema = StructType.fromDDL(schema.to_ddl(required_columns))
    fields = [
        expected_schema[field.name] if field.name in required_columns else field
        for field in actual_schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Read prepared readings and drop the device serial number, which no analysis uses."""
    return read_table(spark, path, schema.MEASUREMENTS).drop("elektromer")


def with_origin(source_df: DataFrame) -> DataFrame:
    """Add an ``origin`` struct with each row's file path, relative to the table root, and row index in that file.

    The value is independent of input splits and of the table's location.
    """
    parent_dirs = next(iter(source_df.inputFiles()), "").split("/")[-2::-1]
    depth = len(list(takewhile(lambda directory: "=" in directory, parent_dirs)))
    file_path = (
        F.substring_index("_metadata.file_path", "/", -depth - 1)
        if depth
        else F.col("_metadata.file_name")
    )
    return source_df.withColumn(
        "origin", F.struct(file_path.alias("file"), "_metadata.row_index")
    )


def list_table_files(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> list[str]:
    """Return the URIs of a table's data files. The list may be empty."""
    return (
        spark.read.schema(schema.to_ddl(columns))
        .parquet(literal_pattern(path))
        .inputFiles()
    )


def validate_file_schemas(
    spark: SparkSession, uris: Sequence[str], required_columns: Mapping[str, str]
) -> None:
    """Validate the required columns in each file, excluding partition columns.

    Spark infers a table's schema from a single file. In the other files it would read a missing column as null and
    misinterpret microseconds as nanoseconds.
    """
    for path in one_file_per_schema(spark, uris):
        with overridden(spark, _NANOS_AS_LONG_SETTINGS):
            actual_schema = spark.read.parquet(literal_pattern(path)).schema
        schema.require_columns(
            actual_schema,
            {
                name: dtype
                for name, dtype in required_columns.items()
                if f"/{name}=" not in path
            },
            path,
        )


def read_raw_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery with ``t_utc`` in nanoseconds, whether stored as integers or as nanosecond timestamps."""
    with overridden(spark, _NANOS_AS_LONG_SETTINGS):
        return read_table(spark, path, schema.RAW_READINGS)


def read_workbook_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read xlsx files under ``directory`` as ``file_name`` (relative path) and ``file_bytes``."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.xlsx", recursiveFileLookup=True)
        .load(directory)
    )
    root = glob_paths(spark, literal_pattern(directory))[0] + "/"
    return files_df.select(
        F.substr("path", F.lit(len(root) + 1)).alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


@dataclass(frozen=True)
class InputFolder:
    """A directory containing each input table as ``<name>.parquet``, either a single file or a directory."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        return posixpath.join(self.path, f"{name}.parquet")

    def measurements(self) -> DataFrame:
        """Read the stored ten-minute readings."""
        return read_measurements(self.spark, self.location("meter_readings"))

    def raw_readings(self) -> DataFrame:
        """Read the incoming delivery of unconverted readings."""
        return read_raw_readings(self.spark, self.location("raw_readings"))

    def fault_log(self, columns: Mapping[str, str] = schema.FAULT_REPORTS) -> DataFrame:
        """Read the central fault log, one row per report."""
        return read_table(self.spark, self.location("fault_log"), columns).select(
            *columns
        )

    def fault_catalog(self) -> DataFrame:
        """Read the manually maintained catalog of fault types."""
        return read_table(
            self.spark, self.location("fault_catalog"), schema.FAULT_CATALOG
        )

    def fault_sheet(self) -> DataFrame:
        """Read fault reports exported as untyped text with arbitrary column names."""
        return self.spark.read.parquet(self.location("fault_sheet"))

    def fault_workbooks(self) -> DataFrame:
        """Read the depots' xlsx files from the ``fault_workbooks`` directory, falling back to a table of file bytes."""
        directory = posixpath.join(self.path, "fault_workbooks")
        if path_exists(self.spark, directory):
            return read_workbook_files(self.spark, directory)
        return read_table(
            self.spark, self.location("fault_workbooks"), schema.WORKBOOKS
        )

    def day_archive(self) -> DataFrame:
        """Read historical daily features and their target labels."""
        return read_table(
            self.spark, self.location("day_archive"), schema.LABELLED_DAYS
        )

    def scored_days(self) -> DataFrame:
        """Read earlier models' predictions alongside the ground-truth labels."""
        return read_table(self.spark, self.location("scored_days"), schema.SCORED_DAYS)
