"""Near-duplicate detection using SimHash and an exact search in vantage-point trees.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search. The top levels of each tree
are fitted on a bounded sample, and their leaves define the shards. Each fingerprint is routed to its home shard, and
replicated as a query to any shard its search radius overlaps. Each shard builds the rest of the tree and emits one edge
per connected fingerprint instead of all pairs. The sample affects only shard balance, never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.functions.draws import hash_to_long
from voltsift.llm.components import connected_components
from voltsift.llm.frames import bounded_sample, cast_id_to_long, unique_column_name
from voltsift.llm.hamming_trees import (
    HammingTree,
    build_covering_fields,
    find_shard_components,
)
from voltsift.operators.joins import materialize_lookup, broadcast_if_small
from voltsift.session import materialize

_SHINGLE_BATCH_SIZE = 2**15
_SAMPLE_ROWS_PER_SHARD = 32


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate matching and search partitioning. Only the first three affect the result.

    ``shard_rows`` is the target number of distinct fingerprints per shard. Shard boundaries are fitted on 32 sampled
    fingerprints per shard, up to ``max_sample_rows`` in total; past that limit, the shards get larger instead.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    trees: int = 3
    shard_rows: int = 100_000
    max_sample_rows: int = 1_000_000


def fingerprint(text: Column, settings: SimHashSettings = SimHashSettings()) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes, duplicates included.

    Words are split on ASCII whitespace, and A-Z is lower-cased. A text shorter than a shingle counts as one shingle.
    A null text or one without words has fingerprint zero.
    """
    shingle_size = settings.shingle_words
    seed = settings.seed

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *[words[offset:] for offset in range(min(shingle_size, len(words)))],
                strict=False,
            ),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(seed))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bit_counts += (
                np.unpackbits(np.frombuffer(digests, np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(digests) // 8
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(hash_text(text.as_py() or b"") for text in texts), ">i8"
            ).astype(np.int64)
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts without words are matched like any others. Grouping depends only on the text, so duplicate rows and ids each
    get their own output row. ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    grouped_df = _with_canonical_rows(documents, settings)
    return grouped_df.select(
        "row.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the one with the smallest id, even if it is duplicated."""
    grouped = _with_canonical_rows(documents, settings).groupBy(
        "row", (F.col("row") == F.col("leader")).alias("leads")
    )
    duplicates_df = materialize(
        grouped.count().filter("NOT leads OR count > 1"), documents.count()
    )
    join_key_col = unique_column_name(documents, "row")

    def join_on_row_key(rows: DataFrame, how: str) -> DataFrame:
        return documents.join(
            broadcast_if_small(rows.select("row").toDF(join_key_col)),
            _row_key() == F.col(join_key_col),
            how,
        )

    unique_df = join_on_row_key(duplicates_df, "left_anti")
    duplicated_canonical_df = duplicates_df.filter("leads")
    if not duplicated_canonical_df.count():
        return unique_df
    return unique_df.union(
        join_on_row_key(duplicated_canonical_df, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Build edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""
    max_distance = settings.max_distance
    fields = build_covering_fields(settings.max_distance, settings.trees)
    target_sample_rows = -(
        -fingerprints_df.count() * _SAMPLE_ROWS_PER_SHARD // settings.shard_rows
    )
    sample = bounded_sample(
        fingerprints_df,
        ["fingerprint"],
        min(target_sample_rows, settings.max_sample_rows),
        settings.seed,
    ).toArrow()
    routing_trees = [
        HammingTree(
            _fingerprints_to_uint64(sample), field, max_distance, _SAMPLE_ROWS_PER_SHARD
        )
        for field in fields
    ]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in map(_fingerprints_to_uint64, batches):
            for tree_idx, tree in enumerate(routing_trees):
                shards, rows, is_home_shard = zip(
                    *tree.route(points, np.ones(len(points), bool)), strict=True
                )
                shard_ids = np.repeat(shards, list(map(len, rows)))
                columns = [
                    np.full_like(shard_ids, tree_idx),
                    shard_ids,
                    points[np.concatenate(rows)].view(np.int64),
                ]
                yield pa.record_batch(
                    [*columns, np.concatenate(is_home_shard)],
                    ["tree", "shard", "fingerprint", "at_home"],
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("fingerprint")
        field = fields[shard["tree"][0].as_py()]
        roots = find_shard_components(
            _fingerprints_to_uint64(shard),
            shard["at_home"].to_numpy(),
            field,
            max_distance,
        )
        non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "node": shard["fingerprint"].take(non_root_idx),
                "root": shard["fingerprint"].take(roots[non_root_idx]),
            }
        )

    routed_df = fingerprints_df.mapInArrow(
        route_to_shards, "tree long, shard long, fingerprint long, at_home boolean"
    )
    return routed_df.groupBy("tree", "shard").applyInArrow(
        search_shard, "node long, root long"
    )


def _fingerprints_to_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _row_key() -> Column:
    """Return a key that identifies a row by id and text hash, and sorts by id with nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        cast_id_to_long(),
        hash_to_long(["text"], 0).alias("content"),
    )


def _with_canonical_rows(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each document's ``row`` key, ``fingerprint`` and ``leader``, its group's canonical (smallest) row key."""
    rows = materialize(
        documents.select(
            _row_key().alias("row"),
            fingerprint(F.col("text"), settings).alias("fingerprint"),
        )
    )
    n_rows = rows.count()
    counts_df = rows.groupBy("fingerprint").agg(
        F.min("row").alias("first"), F.count("*").alias("copies")
    )
    distinct_df = materialize(counts_df, n_rows)
    components_df = connected_components(
        build_fingerprint_edges(distinct_df.select("fingerprint"), settings), n_rows
    )
    roots_df = components_df.select(
        F.explode(F.array("node", "root")).alias("fingerprint"), "root"
    )
    duplicates_df = distinct_df.join(
        roots_df.groupBy("fingerprint").agg(F.min("root").alias("root")),
        "fingerprint",
        "left",
    )
    duplicates_df = duplicates_df.filter("root IS NOT NULL OR copies > 1").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    members_df = materialize(duplicates_df, n_rows)
    canonical_df = materialize_lookup(
        members_df.groupBy("root").agg(F.min("first").alias("leader")), n_rows
    )
    lookup_df = materialize_lookup(
        members_df.join(canonical_df, "root").select("fingerprint", "leader"), n_rows
    )
    return rows.join(lookup_df, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "row")
    )
