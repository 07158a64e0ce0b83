"""Retrieval-based sequence packing: build training sequences from topically related documents.

1. A single scan computes corpus-wide document frequencies and the bytes per topic. A document's topic is its
   minimum term hash (a MinHash), so two documents share a topic with probability equal to their Jaccard similarity.
2. Topics are range-partitioned into shards of equal byte size. Each document gets a seeded random offset within its
   topic, so a large topic or group of duplicates spans more shards. This is the only shuffle of the texts.
3. Each shard builds a BM25 index. A window starts with a seed document and is filled with its top-ranked unused
   neighbours. The document that overflows is split and seeds the next window. Only a shard's last sequence needs
   padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.functions.draws import hash_to_uniform
from voltsift.llm.batches import to_binary_array, lengths_to_offsets, slice_by_byte_size
from voltsift.llm.bm25 import (
    N_TERMS,
    CorpusStatistics,
    InvertedIndex,
    count_terms,
    min_term_hashes,
)
from voltsift.llm.frames import compute_histogram, cast_id_to_long, sanitize_text
from voltsift.llm.tokens import ID_TYPE, Encoder

_PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "retrieved_by long, ids binary"
)
# Per-row overhead added to the text size, so that a shard of empty texts is also bounded.
_ROW_BYTES = 256
_BATCH_BYTES = 2**20
_PIECES_PER_BATCH = 2048
_SHARD_SHIFT = 32


def pack_by_retrieval(
    documents: DataFrame,
    encoder: Encoder,
    window: int = 1024,
    shard_bytes: int = 16 * 2**20,
    query_terms: int = 64,
    seed: int = 42,
) -> DataFrame:
    """Pack all ``documents`` (``doc_id``, ``text``) into sequences of ``window`` tokens and return one row per piece.

    A piece is a span of ``length`` tokens beginning at ``start`` in a document. It is stored as little-endian 32-bit
    ``ids`` and placed at ``offset`` in sequence ``sequence_id``. ``retrieved_by`` is the seed document whose query
    retrieved it, or null.

    A null or empty text encodes to just the end-of-document token, and a null id is treated like any other id. Rows
    that share an id are all packed; duplicates are numbered by ``copy`` and never retrieve each other. Other columns
    are ignored, and empty input returns no pieces. The result does not depend on the partitioning.
    """
    texts_df = documents.select(cast_id_to_long(), sanitize_text())
    statistics, topic_bytes = _compute_corpus_statistics(texts_df.select("text"))
    topics = np.flatnonzero(topic_bytes)
    topic_offsets = lengths_to_offsets(topic_bytes[topics])
    get_worker_encoder = encoder.per_worker(documents.sparkSession)

    @F.arrow_udf("int")
    def assign_shard(text: pa.Array, uniform_draw: pa.Array) -> pa.Array:
        topic_idx = np.searchsorted(topics, min_term_hashes(text))
        byte_offset = topic_offsets[topic_idx] + uniform_draw.to_numpy() * (
            topic_offsets[topic_idx + 1] - topic_offsets[topic_idx]
        )
        return pa.array((byte_offset // shard_bytes).astype(np.int32))

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (shard := _sort_by_id(batches)) is None:
            return
        text, doc_ids = shard["text"], shard["doc_id"]
        token_ids, offsets = get_worker_encoder().encode(text)
        lengths = np.diff(offsets)
        copy_numbers = _number_duplicate_ids(doc_ids)
        order, seed_rows = _fill_windows(
            InvertedIndex(text, statistics, query_terms),
            lengths.tolist(),
            copy_numbers,
            window,
        )
        token_stream = np.concatenate(
            [token_ids[offsets[row] : offsets[row + 1]] for row in order]
        )
        packed_docs = pa.table(
            {
                "doc_id": doc_ids.take(order),
                "copy": copy_numbers[order],
                "retrieved_by": doc_ids.take(seed_rows),
            }
        )
        first_sequence_id = shard["shard"][0].as_py() << _SHARD_SHIFT
        yield from _split_into_pieces(
            token_stream, lengths[order], packed_docs, window, first_sequence_id
        ).to_batches(_PIECES_PER_BATCH)

    sharded_df = texts_df.withColumn(
        "shard", assign_shard("text", hash_to_uniform(["doc_id", "text"], seed))
    )
    n_shards = int(topic_offsets[-1]) // shard_bytes + 1
    return sharded_df.repartitionById(n_shards, "shard").mapInArrow(
        pack_shard, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Return one row per sequence: ``ids`` zero-padded to ``window``, and each piece's document id and length."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_ids = F.rpad(
        concatenated_ids, window * ID_TYPE.itemsize, F.lit(b"\0")
    ).alias("ids")
    grouped_df = pieces.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return grouped_df.select(
        "sequence_id",
        padded_ids,
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _sort_by_id(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch | None:
    """Concatenate a shard's batches and sort by id and text for a deterministic order, or return None if empty."""
    if not (input_batches := list(batches)):
        return None
    shard = pa.concat_batches(input_batches).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
    # Arrow's memory pool would otherwise retain several times the shard's size while NumPy builds the index.
    input_batches.clear()
    pa.default_memory_pool().release_unused()
    return shard


def _compute_corpus_statistics(
    texts_df: DataFrame,
) -> tuple[CorpusStatistics, np.ndarray]:
    """Compute BM25 statistics and bytes per topic from one histogram whose size is fixed by the hashed vocabulary."""

    def iter_entries(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
        for row_slice in slice_by_byte_size(batch["text"], _BATCH_BYTES):
            text = batch["text"][row_slice]
            term_counts = count_terms(text)
            yield term_counts.terms, 1
            yield N_TERMS + term_counts.smallest(len(text)), pc.binary_length(
                text
            ).to_numpy().astype(np.int64) + _ROW_BYTES
            yield 2 * N_TERMS + np.arange(2), np.array(
                [len(text), term_counts.counts.sum()]
            )

    doc_frequencies, topic_bytes, totals = np.split(
        compute_histogram(texts_df, 2 * N_TERMS + 2, iter_entries),
        [N_TERMS, 2 * N_TERMS],
    )
    return CorpusStatistics.from_counts(doc_frequencies, *totals.tolist()), topic_bytes


def _number_duplicate_ids(sorted_ids: pa.Array) -> np.ndarray:
    """Return each row's zero-based row number within its id."""
    group_ids = sorted_ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _fill_windows(
    index: InvertedIndex, lengths: list[int], copy_numbers: np.ndarray, window: int
) -> tuple[list[int], pa.Array]:
    """Fill windows greedily and return the shard's packing order and the seed row that retrieved each row."""
    retrieved_by: dict[int, int | None] = {}
    unused_mask = np.zeros(len(lengths))
    n_tokens = 0
    for rows in np.split(
        np.argsort(copy_numbers, kind="stable"),
        np.cumsum(np.bincount(copy_numbers))[:-1],
    ):
        unused_mask[rows] = 1
        for seed_row in rows.tolist():
            if not unused_mask[seed_row]:
                continue
            retrieved_by[seed_row], unused_mask[seed_row] = None, 0
            n_tokens += lengths[seed_row]
            while n_tokens % window:
                window_end = n_tokens + -n_tokens % window
                neighbour = None
                for neighbour in index.neighbours(seed_row, unused_mask):
                    retrieved_by[neighbour], unused_mask[neighbour] = seed_row, 0
                    n_tokens += lengths[neighbour]
                    if n_tokens >= window_end:
                        break
                if neighbour is None:
                    break
                seed_row = neighbour
    return list(retrieved_by), pa.array(retrieved_by.values(), pa.int64())


def _split_into_pieces(
    token_stream: np.ndarray,
    lengths: np.ndarray,
    packed_docs: pa.Table,
    window: int,
    first_sequence_id: int,
) -> pa.Table:
    """Split the token stream of ``packed_docs`` at every document and window boundary."""
    offsets = lengths_to_offsets(lengths)
    boundaries = np.union1d(offsets, np.arange(0, len(token_stream), window))
    starts = boundaries[:-1]
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    packed_docs = packed_docs.take(doc_idx)
    return pa.table(
        {
            "doc_id": packed_docs["doc_id"],
            "copy": packed_docs["copy"],
            "start": starts - offsets[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": lengths[doc_idx],
            "sequence_id": first_sequence_id + starts // window,
            "offset": starts % window,
            "retrieved_by": packed_docs["retrieved_by"],
            "ids": to_binary_array(token_stream, boundaries).cast(pa.binary()),
        }
    )
