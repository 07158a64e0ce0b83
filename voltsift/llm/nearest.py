"""Approximate Euclidean nearest-neighbour search using one vantage-point tree per shard."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.llm.frames import cast_id_to_long
from voltsift.llm.vector_search import (
    DEFAULT_SHARD_BYTES,
    TopKCandidates,
    is_finite_vector,
    search_shards,
)

DEFAULT_RELAXATION = 5.0

_LEAF_SIZE = 64
_VANTAGE_TRIALS, _TRIAL_POINTS = 8, 64
# Relative tolerance on the bounds, so that rounding error never prunes a true neighbour or a tie.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = DEFAULT_RELAXATION,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and the exact distance ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. A branch is pruned when
    ``relaxation`` times its triangle-inequality bound exceeds the current k-th distance. At 1 the search is exact.
    Above 1, each distance is at most that factor times the true distance at its rank; tune it with :func:`recall`.
    Ties are broken by the smaller id, and a query never matches its own id.

    Rows with a null id, a null or zero vector, or any non-finite component are dropped. Only vectors of the same
    dimension are compared. Duplicate rows count once, and if queries share an id, the smallest vector is used.
    Empty input returns no rows. The result does not depend on the partitioning.
    """
    if relaxation < 1:
        raise ValueError("relaxation must be at least 1")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        typed_df = df.select(
            cast_id_to_long("vec_id"),
            F.col("embedding").cast("array<double>").alias("vector"),
        )
        return typed_df.filter(
            is_finite_vector(F.col("vector"))
            & F.exists("vector", lambda value: value != 0)
        )

    def build_index(ids: np.ndarray, points: np.ndarray):
        return VantagePointTree(ids, points, relaxation).search

    return search_shards(
        select_valid_vectors(vectors),
        select_valid_vectors(queries),
        build_index,
        k,
        shard_bytes,
    ).withColumnRenamed("cost", "score")


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours (e.g. from relaxation 1) in ``found``, or 1 if ``exact`` is empty."""
    hits_df = found.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    hit_rate = (
        exact.join(hits_df, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.zeroifnull("hit")))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


class _Branch(NamedTuple):
    """A subtree of points ``nearest`` to ``farthest`` away from the parent's vantage point. A leaf has no children."""

    rows: np.ndarray
    nearest: float
    farthest: float
    vantage: int
    children: tuple


class VantagePointTree:
    """A tree that recursively splits points at the median distance from a vantage point. Queries run in batches."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, relaxation: float) -> None:
        self._ids = ids
        self._points = points
        self._relaxation = relaxation
        self._squares = np.square(points).sum(axis=1)
        self._random = np.random.default_rng(0)
        self._root = self._grow(np.arange(len(points)), np.zeros(1))
        self.comparisons = 0

    def search(self, queries: np.ndarray, top_k: TopKCandidates) -> None:
        """Scan each query's home leaf for an initial search radius, then every other leaf that cannot be pruned."""
        all_queries = np.arange(len(queries))
        squared_norms = np.square(queries).sum(axis=1)
        home_leaf = np.full(len(queries), -1)

        def scan_leaf(leaf: _Branch, active: np.ndarray) -> None:
            self.comparisons += len(active) * len(leaf.rows)
            squared_norm_sums = (
                squared_norms[active, None] + self._squares[leaf.rows]
            ) * (1 - _ROUNDING_TOLERANCE)
            squared_lower_bounds = (
                squared_norm_sums - 2 * queries[active] @ self._points[leaf.rows].T
            )
            query_idx, row_idx = np.nonzero(
                squared_lower_bounds <= np.square(top_k.worst[active, None])
            )
            query_idx = active[query_idx]
            row_idx = leaf.rows[row_idx]
            top_k.offer(
                query_idx,
                self._ids[row_idx],
                _euclidean_distances(queries[query_idx], self._points[row_idx]),
            )

        def search_home_leaves(branch: _Branch, active: np.ndarray) -> None:
            if not branch.children:
                home_leaf[active] = branch.rows[0]
                scan_leaf(branch, active)
            elif len(active):
                inner, outer = branch.children
                is_inner = (
                    _euclidean_distances(queries[active], self._points[branch.vantage])
                    <= inner.farthest
                )
                search_home_leaves(inner, active[is_inner])
                search_home_leaves(outer, active[~is_inner])

        def search_other_leaves(
            branch: _Branch, active: np.ndarray, lower_bounds: np.ndarray
        ) -> None:
            within_radius = lower_bounds * self._relaxation <= top_k.worst[active]
            active = active[within_radius]
            lower_bounds = lower_bounds[within_radius]
            if not branch.children:
                scan_leaf(branch, active[home_leaf[active] != branch.rows[0]])
            elif len(active):
                distances = _euclidean_distances(
                    queries[active], self._points[branch.vantage]
                )
                for child in branch.children:
                    child_bounds = np.maximum(
                        child.nearest - distances, distances - child.farthest
                    ) - _ROUNDING_TOLERANCE * (distances + child.farthest)
                    search_other_leaves(
                        child, active, np.maximum(lower_bounds, child_bounds)
                    )

        search_home_leaves(self._root, all_queries)
        search_other_leaves(self._root, all_queries, np.zeros(len(queries)))

    def _grow(self, rows: np.ndarray, parent_distances: np.ndarray) -> _Branch:
        if len(rows) <= _LEAF_SIZE:
            return _Branch(rows, parent_distances.min(), parent_distances.max(), -1, ())
        candidates = self._random.choice(rows, _VANTAGE_TRIALS)
        sample = self._random.choice(rows, _TRIAL_POINTS)
        vantage = candidates[
            _euclidean_distances(self._points[candidates, None], self._points[sample])
            .std(axis=1)
            .argmax()
        ]
        distances = _euclidean_distances(self._points[rows], self._points[vantage])
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        children = tuple(self._grow(rows[half], distances[half]) for half in halves)
        return _Branch(
            rows, parent_distances.min(), parent_distances.max(), vantage, children
        )


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=-1))
