"""DataFrame utilities shared by several operators: input casting, distributed histograms and bounded sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.functions.draws import hash_to_uniform
from voltsift.session import materialize

_HISTOGRAM_BLOCKS = 32
_TASKS_PER_MERGE = 256
_BLOCK_SCHEMA = "block long, kind string, counters binary"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def cast_id_to_long(column: str = "doc_id") -> Column:
    return F.col(column).cast("long").alias(column)


def binary_labels(labels_df: DataFrame, column: str) -> DataFrame:
    """Return one (``doc_id``, ``label``) row per id that has a 0 or 1 in ``column``. Conflicts resolve to 1."""
    typed_df = labels_df.select(
        cast_id_to_long(), F.col(column).cast("int").alias("label")
    )
    by_id = typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id")
    return materialize(by_id.agg(F.max("label").alias("label")), labels_df.count())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def bounded_sample(
    df: DataFrame, keys: Sequence[str], max_rows: int, seed: int
) -> DataFrame:
    """Return a seeded sample of at most ``max_rows`` rows, independent of partitioning.

    ``df`` is scanned twice, so it should be cheap to read.
    """
    random_value = hash_to_uniform(keys, seed)
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(max_rows)


def compute_histogram(
    df: DataFrame,
    n_bins: int,
    get_increments: Callable[
        [pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray | int]]
    ],
) -> np.ndarray:
    """Sum the (bin indices, increments) that ``get_increments`` yields per batch of ``df`` into ``n_bins`` counters.

    Each task builds a partial histogram and emits it as compressed blocks. Blocks are merged in a two-level tree
    aggregation, so no task receives every partial result, and the data collected is bounded by ``n_bins``.
    """
    block_size = -(-n_bins // _HISTOGRAM_BLOCKS)

    def compress_block(block: int, counters: np.ndarray) -> pa.RecordBatch:
        downcast = counters.astype(np.min_scalar_type(-counters.max() - 1))
        compressed = pa.compress(downcast, "zstd", asbytes=True)
        return pa.record_batch(
            {"block": [block], "kind": [downcast.dtype.str], "counters": [compressed]}
        )

    def decompress_block(row: dict) -> np.ndarray:
        dtype = np.dtype(row["kind"])
        return np.frombuffer(
            pa.decompress(row["counters"], block_size * dtype.itemsize, "zstd"), dtype
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_HISTOGRAM_BLOCKS * block_size, np.int64)
        for batch in batches:
            for bin_indices, increments in get_increments(batch):
                np.add.at(counters, bin_indices, increments)
        yield from (
            compress_block(block, part)
            for block, part in enumerate(counters.reshape(-1, block_size))
            if part.any()
        )

    def merge_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(block_size, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                counters += decompress_block(row)
        yield compress_block(key[0].as_py(), counters)

    merge_group = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    task_counts_df = df.mapInArrow(count_partition, _BLOCK_SCHEMA).withColumn(
        "team", merge_group
    )
    group_counts_df = task_counts_df.groupBy("block", "team").applyInArrow(
        merge_blocks, _BLOCK_SCHEMA
    )
    histogram = np.zeros((_HISTOGRAM_BLOCKS, block_size), np.int64)
    for row in (
        group_counts_df.groupBy("block")
        .applyInArrow(merge_blocks, _BLOCK_SCHEMA)
        .collect()
    ):
        histogram[row.block] = decompress_block(row.asDict())
    return histogram.ravel()[:n_bins]
