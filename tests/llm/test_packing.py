"""Tests that packing includes every token exactly once, needs little padding, and groups BM25 neighbours."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_records, rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    plain_ids,
    generate_text,
    read_sample_rows,
)
from voltsift.llm.bm25 import N_TERMS, CorpusStatistics, InvertedIndex, count_terms
from voltsift.llm.jobs import pack_documents
from voltsift.llm.packing import assemble_sequences, pack_by_retrieval


def group_pieces(pieces, *keys, order):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order]):
        groups[tuple(piece[key] for key in keys)].append(piece)
    return groups


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = []
    for sequence in group_pieces(pieces, "sequence_id", order="offset").values():
        *offsets, total = accumulate((piece["length"] for piece in sequence), initial=0)
        assert [piece["offset"] for piece in sequence] == offsets
        lengths.append(total)
    return lengths


def build_index(texts, query_terms):
    term_counts = count_terms(pa.array(texts))
    doc_freqs = np.bincount(term_counts.terms, minlength=N_TERMS)
    statistics = CorpusStatistics.from_counts(
        doc_freqs, len(texts), term_counts.counts.sum()
    )
    return InvertedIndex(pa.array(texts), statistics, query_terms)


def test_index_ranking_matches_reference_bm25():
    texts = [generate_text(seed, 20 + 5 * seed, "ba de ki lo") for seed in range(25)]
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def score(tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        idf = {
            word: math.log(1 + (25 - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5))
            for word in term_freqs[0]
        }
        return sum(
            idf[word] * tf[word] * 2.2 / (tf[word] + length_norm)
            for word in term_freqs[0]
        )

    index = build_index(texts, query_terms=1000)
    assert index.scores(count_terms(pa.array(texts[:1])).terms) == pytest.approx(
        list(map(score, term_freqs)), rel=1e-5
    )
    unused_mask = np.arange(25) % 2.0
    assert list(index.neighbours(0, unused_mask)) == sorted(
        range(1, 25, 2), key=lambda row: -score(term_freqs[row])
    )


def test_short_query_retrieves_all_documents_with_a_shared_term():
    unused_mask = np.array([0.0, 1, 1, 1, 1])
    retrieved = []
    for row in build_index(
        ["Rare, common", "common", "other", "rare", "COMMON too"], 1
    ).neighbours(0, unused_mask):
        retrieved.append(row)
        unused_mask[row] = 0
    assert retrieved == [3, 1, 4]


def test_job_packs_every_token_exactly_once(spark, tiny_data):
    pieces = collect_records(pack_documents(spark, tiny_data))
    pieces_by_doc = group_pieces(pieces, "doc_id", order="start")
    for doc_id, text in read_sample_rows(tiny_data, "documents", "doc_id", "text"):
        token_ids = np.array(plain_ids(text), "<u4")
        start = 0
        for piece in pieces_by_doc.pop((doc_id,)):
            assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
            assert piece["ids_crc32"] == zlib.crc32(
                token_ids[start : start + piece["length"]].tobytes()
            )
            start += piece["length"]
        assert start == len(token_ids)
    assert not pieces_by_doc
    assert sorted(get_sequence_lengths(pieces))[1:] == [1024] * (
        len(get_sequence_lengths(pieces)) - 1
    )


def test_packs_all_edge_case_rows_regardless_of_partitioning(spark, encoder):
    edge_case_df = documents(spark, make_edge_case_rows(), clashing=True)
    pieces = collect_records(pack_by_retrieval(edge_case_df, encoder, window=64))
    actual = [
        (
            doc_id,
            np.frombuffer(
                b"".join(piece["ids"] for piece in doc_pieces), "<u4"
            ).tolist(),
        )
        for (doc_id, _), doc_pieces in group_pieces(
            pieces, "doc_id", "copy", order="start"
        ).items()
    ]
    assert sorted(actual, key=str) == sorted(
        [(doc_id, plain_ids(text)) for doc_id, text in make_edge_case_rows()], key=str
    )
    assert max(get_sequence_lengths(pieces)) == 64
    assert (
        collect_records(
            pack_by_retrieval(edge_case_df.repartition(5), encoder, window=64)
        )
        == pieces
    )


def test_sequences_group_documents_by_topic(spark, encoder):
    topics = ["ba de ki", "lo mu na", "po ri su", "ta ve wo"]
    corpus_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 30, topics[doc_id % 4]))
            for doc_id in range(200)
        ],
    )
    pieces = collect_records(pack_by_retrieval(corpus_df, encoder, window=256))
    assert all(
        piece["retrieved_by"] is None
        or (piece["retrieved_by"] - piece["doc_id"]) % 4 == 0
        for piece in pieces
    )
    sequences = group_pieces(pieces, "sequence_id", order="offset").values()
    assert (
        sum(
            len({piece["doc_id"] % 4 for piece in sequence}) > 1
            for sequence in sequences
        )
        <= 3
        < len(sequences) / 5
    )


def test_duplicates_are_distributed_across_shards(spark, encoder):
    duplicates_df = documents(
        spark, [(doc_id, generate_text(0, 50)) for doc_id in range(1200)]
    )
    pieces = collect_records(
        pack_by_retrieval(duplicates_df, encoder, shard_bytes=150_000)
    )
    docs_per_shard = Counter(
        piece["sequence_id"] >> 32 for piece in pieces if piece["start"] == 0
    )
    assert docs_per_shard.total() == 1200 and max(docs_per_shard.values()) < 400


def test_sequences_are_assembled_and_padded(spark, encoder):
    pieces_df = pack_by_retrieval(
        documents(spark, [(1, "one two"), (2, "two three")]), encoder, window=4
    )
    token_ids = np.array([*plain_ids("one two"), *plain_ids("two three"), 0, 0], "<u4")
    expected = [
        (0, token_ids[:4].tobytes(), [1, 2], [3, 1]),
        (1, token_ids[4:].tobytes(), [2], [2]),
    ]
    assert sorted(rows(assemble_sequences(pieces_df, window=4))) == expected


def test_empty_input_produces_no_pieces(spark, encoder):
    assert rows(pack_by_retrieval(documents(spark, []), encoder)) == []
