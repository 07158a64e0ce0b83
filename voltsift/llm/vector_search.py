"""Shared vector search utilities: partitioning into shards and query blocks, and per-query top-k tracking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltsift.llm.batches import as_matrix

DEFAULT_SHARD_BYTES = 32 * 2**20

# Small tables are still split into a few shards, as long as each is large enough to be worth indexing.
_FEW_SHARDS, _SMALLEST_SHARD_BYTES = 12, 2**20
_QUERY_BATCH_SIZE = 4096


class TopKCandidates:
    """Tracks the ``k`` lowest-cost candidates for each query, breaking ties by the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int, kind: np.dtype) -> None:
        self.query_ids = query_ids
        self.vacant = np.inf if kind.kind == "f" else np.iinfo(kind).max
        self._costs = np.full((len(query_ids), k), self.vacant, kind)
        self._ids = np.zeros((len(query_ids), k), np.int64)

    @property
    def worst(self) -> np.ndarray:
        """Each query's cost threshold for entering the top k, or the ``vacant`` sentinel until it has k candidates."""
        return self._costs[:, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, costs: np.ndarray
    ) -> None:
        """Merge candidates into the top k of the queries at ``query_indices``, excluding self-matches."""
        not_self = ids != self.query_ids[query_indices]
        affected = np.unique(query_indices[not_self])
        k = self._ids.shape[1]
        query_indices = np.concatenate(
            [np.repeat(affected, k), query_indices[not_self]]
        )
        ids = np.concatenate([self._ids[affected].ravel(), ids[not_self]])
        costs = np.concatenate([self._costs[affected].ravel(), costs[not_self]])
        order = np.lexsort((ids, costs, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], affected)[:, None] + np.arange(k)
        ]
        self._ids[affected], self._costs[affected] = ids[top_k], costs[top_k]

    def table(self) -> pa.Table:
        filled = self._costs != self.vacant
        query_ids = np.repeat(self.query_ids, filled.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[filled],
                "cost": self._costs[filled],
            }
        )


ShardSearch = Callable[[np.ndarray, TopKCandidates], None]


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value) < float("inf")), F.lit(False)
    )


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    build_index: Callable[[np.ndarray, np.ndarray], ShardSearch],
    k: int,
    shard_bytes: int,
) -> DataFrame:
    """Return each query's ``k`` lowest-cost candidates as ``query_id``, ``rank``, ``vec_id`` and ``cost``.

    Both DataFrames have ``vec_id`` and ``vector``. Vectors are hash-partitioned into shards and queries into blocks,
    each of about ``shard_bytes``, and each shard-block pair is searched by one task. ``build_index`` takes a shard's
    ids and vectors and returns a search function. Each pair emits at most ``k`` rows per query, and nothing is
    broadcast or collected.
    """
    element_type = vectors.schema["vector"].dataType.elementType.simpleString()
    vectors = vectors.filter("vec_id IS NOT NULL")
    queries = queries.filter("vec_id IS NOT NULL")
    vector_bytes, query_bytes = (
        df.agg(F.sum(8 * F.size("vector") + 8)).first()[0] or 0
        for df in (vectors, queries)
    )
    n_shards = max(
        vector_bytes // shard_bytes + 1,
        min(_FEW_SHARDS, vector_bytes // _SMALLEST_SHARD_BYTES),
    )
    n_blocks = query_bytes // shard_bytes + 1

    def assign_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_buckets)).cast("int")

    def replicate(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def group_by_cell(df: DataFrame, shard: Column, block: Column):
        bucketed = df.select(
            "*",
            F.size("vector").alias("width"),
            shard.alias("shard"),
            block.alias("block"),
        )
        return bucketed.groupBy("width", "shard", "block")

    def search_cell(
        key: tuple[pa.Scalar, ...], shard: pa.Table, block: pa.Table
    ) -> pa.Table:
        query_vectors = as_matrix(block["vector"], key[0].as_py())
        query_ids = block["vec_id"].to_numpy()
        results = [TopKCandidates(query_ids[:0], k, query_vectors.dtype)]
        if len(shard) and len(block):
            search = build_index(
                *_prune_duplicate_vectors(
                    shard["vec_id"].to_numpy(),
                    as_matrix(shard["vector"], key[0].as_py()),
                    k,
                )
            )
            for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
                results.append(
                    TopKCandidates(
                        query_ids[start : start + _QUERY_BATCH_SIZE],
                        k,
                        query_vectors.dtype,
                    )
                )
                search(query_vectors[start : start + _QUERY_BATCH_SIZE], results[-1])
        return pa.concat_tables(top_k.table() for top_k in results)

    shards = group_by_cell(vectors, assign_bucket(n_shards), replicate(n_blocks))
    blocks = group_by_cell(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector")),
        replicate(n_shards),
        assign_bucket(n_blocks),
    )
    candidates = shards.cogroup(blocks).applyInArrow(
        search_cell, f"query_id long, vec_id long, cost {element_type}"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "cost").filter(
        F.col("rank") <= k
    )


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort a shard's rows deterministically and drop duplicates that cannot appear in any query's top k.

    Identical vectors tie on cost, so keep only their ``k`` smallest ids, plus one in case of a self-match.
    """
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    group_ids = np.cumsum(np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1)))
    distinct = np.flatnonzero(
        np.append(True, (group_ids[1:] != group_ids[:-1]) | (ids[1:] != ids[:-1]))
    )
    keep_indices = distinct[
        np.arange(len(distinct))
        - np.searchsorted(group_ids[distinct], group_ids[distinct])
        <= k
    ]
    return ids[keep_indices], vectors[keep_indices]
