"""A tokenised corpus stored as Arrow stream files that a trainer can memory-map.

Each row of a file is one sequence:

- ``input_ids``: a fixed-size list of unsigned 16-bit token ids, or 32-bit ones for a larger vocabulary.
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file's last sequence.
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their exclusive end offsets.

Documents can span sequences, but never files. The ``manifest`` table lists the files in order. It is written last,
and every task attempt writes to a unique file name, so orphaned files from a lost executor or an aborted run are
never read.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.llm.batches import to_binary_array, slice_by_byte_size
from voltsift.llm.frames import cast_id_to_long, sanitize_text
from voltsift.llm.tokens import ID_TYPE, Encoder
from voltsift.operators.ordering import with_prefix_sums
from voltsift.session import materialize
from voltsift.sources.files import qualified_path
from voltsift.sources.tables import OutputFolder

_TEXT_BATCH_BYTES = 2 * 2**20
_MIN_FILE_TEXT_BYTES = 2**20
_FILE_SCHEMA = (
    "number long, file string, n_sequences long, n_documents long, n_tokens long"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
    text_bytes_per_file: int = 64 * 2**20,
) -> DataFrame:
    """Tokenise ``documents`` (``doc_id``, ``text``), write them in ascending ``doc_id`` order and return the manifest.

    ``folder`` must be accessible to both Spark and PyArrow on every executor. A null or empty text is encoded as just
    the end token. Null ids sort first, rows with duplicate ids are all written, ordered by text, and empty input
    produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = qualified_path(spark, folder)
    schema = _build_arrow_schema(
        sequence_length, pa.uint16() if encoder.largest_id < 2**16 else pa.uint32()
    )
    run_dir = f"sequences-{uuid.uuid4().hex[:12]}"
    get_encoder = encoder.per_worker(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _encode_sequence_batches(
            batches, get_encoder(), schema, sequence_length * sequences_per_batch
        )
        if (first_batch := next(sequences, None)) is None:
            return
        task = TaskContext.get()
        file_name = f"{run_dir}/{task.partitionId():07d}-{task.taskAttemptId()}.arrows"
        filesystem, path = _locate(posixpath.join(folder, file_name))
        filesystem.create_dir(posixpath.dirname(path))
        entry = {
            "number": task.partitionId(),
            "file": file_name,
            "n_sequences": 0,
            "n_documents": 0,
            "n_tokens": 0,
        }
        with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
            sink, schema
        ) as writer:
            for batch in chain([first_batch], sequences):
                writer.write_batch(batch)
                entry["n_sequences"] += len(batch)
                entry["n_documents"] += len(batch["doc_ids"].values)
                entry["n_tokens"] += batch["attention_mask"].values.true_count
        yield pa.RecordBatch.from_pylist([entry])

    total_bytes = (
        documents.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0] or 0
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_FILE_TEXT_BYTES
    )
    n_files = max(total_bytes // text_bytes_per_file + 1, parallelism)
    partitioned = documents.select(cast_id_to_long(), "text").repartitionByRange(
        n_files, "doc_id"
    )
    texts = partitioned.sortWithinPartitions("doc_id", "text").select(
        "doc_id", sanitize_text()
    )
    files = materialize(texts.mapInArrow(write_partition, _FILE_SCHEMA))
    manifest = with_prefix_sums(
        files, ["number"], {"first_token": F.col("n_tokens")}, n_files
    )
    return OutputFolder(spark, folder).write("manifest", materialize(manifest, n_files))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents as ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian 32-bit)."""
    folder = qualified_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = _locate(posixpath.join(folder, entry["file"]))
            with filesystem.open_input_file(path) as source:
                yield from _unpack_documents(
                    pa.ipc.open_stream(source), entry["first_token"]
                )

    manifest = OutputFolder(spark, folder).table("manifest").read()
    files = manifest.select("file", "first_token").repartitionByRange(
        max(manifest.count(), 1), "first_token"
    )
    return files.mapInArrow(read_partition, "doc_id long, start long, ids binary")


class SequenceFile:
    """Random access to the sequences of one file. Local files are memory-mapped, with zero-copy ids and masks."""

    def __init__(self, path: str) -> None:
        filesystem, path = _locate(path)
        with filesystem.open_input_file(path) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._places = range(sum(map(len, self._batches)))

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask. This is O(1), as all batches but the last have the same length."""
        batch_index, row = divmod(self._places[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and path."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _build_arrow_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema(
        {
            "input_ids": pa.list_(id_type, length),
            "attention_mask": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
    )


def _encode_sequence_batches(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    schema: pa.Schema,
    batch_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Encode ordered texts and pack them into batches of ``batch_tokens`` tokens. Only the last may be shorter."""
    ids = np.empty(0, ID_TYPE)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    for batch in batches:
        for rows in slice_by_byte_size(batch["text"], _TEXT_BATCH_BYTES):
            new_ids, offsets = encoder.encode(batch["text"][rows])
            doc_ends = np.concatenate([doc_ends, len(ids) + offsets[1:]])
            ids = np.concatenate([ids, new_ids])
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"][rows]])
            while len(ids) >= batch_tokens:
                n_complete = np.searchsorted(doc_ends, batch_tokens, side="right")
                yield _build_sequence_batch(
                    ids[:batch_tokens],
                    doc_ids[:n_complete],
                    doc_ends[:n_complete],
                    schema,
                )
                ids = ids[batch_tokens:]
                doc_ids = doc_ids[n_complete:]
                doc_ends = doc_ends[n_complete:] - batch_tokens
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, schema)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    list_type = schema.field("input_ids").type
    length = list_type.list_size
    padded = pa.array(np.pad(ids, (0, -len(ids) % length))).cast(list_type.value_type)
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, length), side="right"
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(padded, length),
        pa.FixedSizeListArray.from_arrays(
            np.repeat([True, False], [len(ids), len(padded) - len(ids)]), length
        ),
        pa.ListArray.from_arrays(list_offsets, doc_ids),
        pa.ListArray.from_arrays(
            list_offsets, ((doc_ends - 1) % length + 1).astype(np.int32)
        ),
    ]
    return pa.record_batch(columns, schema=schema)


def _unpack_documents(
    sequences: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Unpack the output of :func:`_encode_sequence_batches` into documents. ``start`` is the file's token offset."""
    buffer: list[np.ndarray] = []
    for batch in sequences:
        n_buffered = sum(map(len, buffer))
        buffer.append(
            batch["input_ids"].values.filter(batch["attention_mask"].values).to_numpy()
        )
        doc_ends = batch["doc_ends"]
        if len(doc_ends.values):
            ends = (
                doc_ends.value_parent_indices().to_numpy()
                * batch["input_ids"].type.list_size
                + doc_ends.values.to_numpy()
            )
            ids = np.concatenate(buffer, dtype=ID_TYPE)
            offsets = np.concatenate([[0], n_buffered + ends])
            tokens = to_binary_array(ids, offsets).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].values,
                    "start": start + offsets[:-1],
                    "ids": tokens,
                }
            )
            buffer = [ids[offsets[-1] :]]
            start = start + offsets[-1]
