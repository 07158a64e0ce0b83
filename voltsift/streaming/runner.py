"""Sources and exactly-once sinks for the streaming jobs."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltsift.schema import to_ddl
from voltsift.session import overridden, create_small_dataframe
from voltsift.sources.files import is_directory, literal_pattern, path_exists
from voltsift.sources.inputs import InputFolder, validate_file_schemas, list_table_files
from voltsift.sources.tables import (
    MICROSECOND_TIMESTAMP_SETTINGS,
    CONCURRENT_WRITER_SETTINGS,
    OutputFolder,
    Table,
)

BATCH_SIZE_SETTING = "spark.voltsift.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 2**30

# By default, Spark silently ignores files more than a week older than the newest file it has seen.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

Transform = Callable[[DataFrame], DataFrame]


def read_input_stream(
    inputs: InputFolder, outputs: OutputFolder, name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read an input table as a file stream with an explicit schema, splitting any backlog into bounded micro-batches.

    The table may be a file, a directory or a partitioned directory. Files added since the last run are first
    validated against ``columns``, so a schema mismatch fails the job before anything is written.
    """
    spark, path = inputs.spark, inputs.location(name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    if is_directory(spark, path):
        _validate_new_files(path, columns, outputs.table(f"checked_files/{name}"))
        pattern = literal_pattern(path)
    else:
        validate_file_schemas(spark, list_table_files(spark, path, columns), columns)
        # The file source requires a plain path to be a directory, so use a glob to match a single file.
        pattern = posixpath.join(
            literal_pattern(posixpath.dirname(path)), f"{{{posixpath.basename(path)}}}"
        )
    batch_bytes = spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(to_ddl(columns)).options(
        maxBytesPerTrigger=batch_bytes, **_NO_FILE_AGE_LIMIT
    )
    return reader.parquet(pattern).select(*columns)


def append(
    outputs: OutputFolder,
    name: str,
    stream_df: DataFrame,
    folders_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to a Parquet table and return the table.

    Spark's file sink logs the files of each committed micro-batch, and only those are visible to readers.
    """
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(*folders_by)
        .option("path", outputs.location(name))
    )
    with overridden(
        outputs.spark, MICROSECOND_TIMESTAMP_SETTINGS | CONCURRENT_WRITER_SETTINGS
    ):
        _run_available_now(outputs, name, writer)
    return outputs.spark.read.schema(stream_df.schema).parquet(outputs.location(name))


def for_each_batch(
    outputs: OutputFolder,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch`` with each micro-batch and an ID that stays the same if the batch is replayed."""
    _run_available_now(
        outputs,
        name,
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, f"batch-{batch_id}")
        ),
    )


def publish_totals(
    outputs: OutputFolder,
    name: str,
    totals_df: DataFrame,
    transform: Transform = lambda df: df,
) -> DataFrame:
    """Replace a table with a small, transformed running aggregate after each micro-batch. Return the final table."""
    table = outputs.table(name)
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda df, _batch_id: table.write(transform(df))
    )
    _run_available_now(outputs, name, writer)
    return (
        table.read() if table.exists() else transform(empty_dataframe_like(totals_df))
    )


def empty_dataframe_like(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)


def _run_available_now(
    outputs: OutputFolder, name: str, writer: DataStreamWriter
) -> None:
    """Run a streaming query until it has processed all available data."""
    checkpoint = outputs.location(f"checkpoints/{name}")
    query = (
        writer.trigger(availableNow=True)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _validate_new_files(path: str, columns: Mapping[str, str], manifest: Table) -> None:
    """Validate the schemas of files not yet listed in ``manifest``, then record them there."""
    files = set(list_table_files(manifest.spark, path, columns))
    if new_files := files - {
        row.file for row in (manifest.read().collect() if manifest.exists() else ())
    }:
        validate_file_schemas(manifest.spark, sorted(new_files), columns)
        manifest.write(
            create_small_dataframe(manifest.spark, zip(files), "file string").coalesce(
                1
            )
        )
