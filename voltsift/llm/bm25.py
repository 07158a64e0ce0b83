"""Okapi BM25 over hashed terms: term frequencies and a per-shard inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltsift.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    expand_spans,
    slice_by_byte_size,
)

TERM_BITS = 20
N_TERMS = 2**TERM_BITS

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_BATCH_BYTES = 2**18
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Odd multipliers that mix a word's bytes into all bits of its hash.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class TermCounts(NamedTuple):
    """Sparse term frequencies, with one entry per (text, term) pair, sorted by text and then term."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def smallest(self, n_texts: int) -> np.ndarray:
        """Return the :func:`min_term_hashes` of the counted texts."""
        row_starts = np.flatnonzero(np.diff(self.rows, prepend=-1))
        min_hashes = np.full(n_texts, N_TERMS - 1)
        min_hashes[self.rows[row_starts]] = self.terms[row_starts]
        return min_hashes


class CorpusStatistics(NamedTuple):
    """Corpus-wide BM25 statistics that keep scoring consistent across shards."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def from_counts(
        cls, document_frequencies: np.ndarray, n_documents: int, n_words: int
    ) -> CorpusStatistics:
        idf = np.log1p(
            (n_documents - document_frequencies + 0.5) / (document_frequencies + 0.5)
        )
        return cls(idf.astype(np.float32), max(n_words, 1) / max(n_documents, 1))


def count_terms(texts: pa.Array) -> TermCounts:
    """Count the terms in each text.

    Terms are runs of ASCII letters (case-insensitive), digits and non-ASCII characters, hashed to ``TERM_BITS`` bits.
    """
    chunks = [np.empty((3, 0), np.int32)]
    for batch_slice in slice_by_byte_size(texts, _BATCH_BYTES):
        rows, terms = _words(texts[batch_slice])
        keys, counts = np.unique(rows << TERM_BITS | terms, return_counts=True)
        chunks.append(
            np.array(
                [(keys >> TERM_BITS) + batch_slice.start, keys & (N_TERMS - 1), counts],
                np.int32,
            )
        )
    return TermCounts(*np.concatenate(chunks, axis=1))


def min_term_hashes(texts: pa.Array) -> np.ndarray:
    """Return the minimum term hash of each text, or ``N_TERMS - 1`` if it has no terms."""
    min_hashes = np.full(len(texts), N_TERMS - 1)
    for batch_slice in slice_by_byte_size(texts, _BATCH_BYTES):
        np.minimum.at(min_hashes[batch_slice], *_words(texts[batch_slice]))
    return min_hashes


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's row index and term hash. The hash covers its length and its first and last eight bytes."""
    data, offsets = flatten_to_bytes(
        pc.ascii_lower(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        )
    )
    is_word_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    mask = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    head = uint64_view[starts] & mask
    tail = uint64_view[starts + np.maximum(lengths - 8, 0)] & mask
    mixed = (head * _SPREAD + lengths.astype(np.uint64)) ^ (tail * _MIX)
    terms = ((mixed ^ (mixed >> 32)) * _SPREAD >> (64 - TERM_BITS)).astype(np.int64)
    return (
        np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))),
        terms,
    )


class InvertedIndex:
    """Posting lists for the texts in one shard, queried with a text from the same shard."""

    def __init__(
        self, texts: pa.Array, corpus_stats: CorpusStatistics, query_terms: int
    ) -> None:
        rows, terms, counts = count_terms(texts)
        self._size = len(texts)
        self._query_terms = query_terms
        length_norm = K1 * (
            1 - B + B * np.bincount(rows, counts, len(texts)) / corpus_stats.mean_length
        )
        document_frequencies = np.bincount(terms, minlength=N_TERMS).astype(np.int32)
        document_frequencies[document_frequencies == 1] = 0
        is_shared = document_frequencies[terms] > 0
        rows = rows[is_shared]
        terms = terms[is_shared]
        counts = counts[is_shared].astype(np.float32)
        self._terms = terms
        self._text_offsets = np.searchsorted(
            rows, np.arange(len(texts) + 1, dtype=np.int32)
        )
        self._weights = (
            corpus_stats.idf[terms]
            * counts
            * (K1 + 1)
            / (counts + length_norm.astype(np.float32)[rows])
        )

        term_order = terms.astype(np.int64) << 32
        term_order |= np.arange(len(rows), dtype=np.int32)
        term_order.sort()
        term_order &= 0xFFFFFFFF
        self._posting_offsets = np.insert(
            np.cumsum(document_frequencies, dtype=np.int32), 0, 0
        )
        self._posting_rows, self._posting_weights = (
            rows[term_order],
            self._weights[term_order],
        )

    def neighbours(self, query_row: int, unused_mask: np.ndarray) -> Iterator[int]:
        """Yield the row of every unused text that shares a term with ``query_row``, best match first.

        The first query uses the text's ``query_terms`` highest-weighted terms, whose posting lists are short. Texts
        that match none of them follow, ranked by all its terms. The caller clears ``unused_mask`` for rows it consumes.
        """
        term_slice = slice(
            self._text_offsets[query_row], self._text_offsets[query_row + 1]
        )
        queries = [self._terms[term_slice]]
        if len(queries[0]) > self._query_terms:
            queries.insert(
                0,
                queries[0][
                    np.argsort(-self._weights[term_slice], kind="stable")[
                        : self._query_terms
                    ]
                ],
            )
        for terms in queries:
            scores = self.scores(terms) * unused_mask
            while scores[best_row := int(scores.argmax())] > 0:
                yield best_row
                scores[best_row] = 0

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Return the BM25 score of every text for a query of distinct terms."""
        starts = self._posting_offsets[terms]
        postings = expand_spans(starts, self._posting_offsets[terms + 1] - starts)
        return np.bincount(
            self._posting_rows[postings], self._posting_weights[postings], self._size
        )
