"""Exact maximum inner product search over integer vectors, by norm-bucketed retrieval (Teflioudi et al., 2015).

An inner product is two norms times a cosine. A shard's vectors are bucketed by norm and scanned in descending order,
so the current k-th best product gives a minimum cosine for each bucket: its local threshold. Above one, the query
terminates early. A high threshold requires a vector to be closely aligned with the query, which allows pruning on
individual coordinates. A low threshold allows pruning only by norm. Remaining candidates are verified in integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.llm.frames import cast_id_to_long
from voltsift.llm.vector_search import (
    DEFAULT_SHARD_BYTES,
    TopKCandidates,
    search_shards,
)

# A bucket ends where norms drop below this fraction of its largest, subject to minimum and maximum row counts.
_LENGTH_SHARE = 0.9
_FEWEST_ROWS = 32
_MOST_ROWS = 256
# The local threshold at which coordinate pruning beats norm pruning, and the number of coordinates to test.
_COORDINATE_THRESHOLD, _FOCUS_COORDINATES = 0.5, 3
_ROUNDING_TOLERANCE = 1e-6
_PAIR_BATCH_SIZE = 2**14
_MAX_SQUARED_NORM = 9e18


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if it is null, non-finite or would overflow a long."""
    scaled = F.transform(vector, lambda value: value.cast("double") * scale)
    return F.transform(
        scaled, lambda value: F.when(F.abs(value) < 2.0**63, F.floor(value))
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Return each query's ``k`` largest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and an integer ``embedding`` (see :func:`quantize`); other columns are ignored.
    Ties go to the smaller id, and a query never matches its own id. Zero vectors score zero.

    Rows with a null id, vector or component are dropped, as are vectors with a norm above three billion, whose products
    could overflow. Only vectors of the same dimension are compared. Duplicate rows count once, and queries that
    share an id are deduplicated to the smallest vector. Empty input returns no rows.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        typed = df.select(
            cast_id_to_long("vec_id"),
            F.col("embedding").cast("array<long>").alias("vector"),
        )
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )
        return typed.filter(squared_norm <= _MAX_SQUARED_NORM)

    def build_index(ids: np.ndarray, points: np.ndarray):
        return NormBuckets(ids, points).search

    matches = search_shards(
        select_valid_vectors(vectors),
        select_valid_vectors(queries),
        build_index,
        k,
        shard_bytes,
    )
    return matches.select("query_id", "rank", "vec_id", (-F.col("cost")).alias("score"))


class NormBuckets:
    """One shard's vectors, sorted by descending norm. ``pruned`` counts the pairs eliminated by each pruning rule."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        norms = np.linalg.norm(points, axis=1)
        order = np.argsort(-norms, kind="stable")
        self._ids = ids[order]
        self._points = points[order]
        self._lengths = norms[order]
        self._angles = _axis_angles(self._points, self._lengths).T.astype(
            np.float32, order="C"
        )
        self.pruned: Counter[str] = Counter()

    def search(self, queries: np.ndarray, top_k: TopKCandidates) -> None:
        norms = np.linalg.norm(queries, axis=1)
        focus_axes = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
        focus_angles = np.take_along_axis(
            _axis_angles(queries, norms), focus_axes, axis=1
        )
        for bucket in self._buckets():
            upper_bound = norms * self._lengths[bucket.start]
            min_score = -top_k.worst.astype(float) - _ROUNDING_TOLERANCE * upper_bound
            active_queries = np.flatnonzero(min_score <= upper_bound)
            n_skipped = (
                bucket.stop if len(active_queries) else len(self._ids)
            ) - bucket.start
            self.pruned["bucket"] += (len(queries) - len(active_queries)) * n_skipped
            if not len(active_queries):
                break
            threshold = np.divide(
                min_score,
                upper_bound,
                out=np.full(len(queries), -1.0),
                where=upper_bound > 0,
            )
            use_coordinates = threshold[active_queries] >= _COORDINATE_THRESHOLD
            by_coordinate = active_queries[use_coordinates]
            by_norm = active_queries[~use_coordinates]
            norm_mask = (
                norms[by_norm, None] * self._lengths[bucket] >= min_score[by_norm, None]
            )
            angle_mask = self._aligned(
                bucket,
                focus_axes[by_coordinate],
                focus_angles[by_coordinate],
                threshold[by_coordinate],
            )
            for rule, query_indices, candidate_mask in (
                ("length", by_norm, norm_mask),
                ("coordinate", by_coordinate, angle_mask),
            ):
                self.pruned[rule] += candidate_mask.size - np.count_nonzero(
                    candidate_mask
                )
                self._verify(
                    bucket, queries, query_indices, candidate_mask, min_score, top_k
                )

    def _buckets(self) -> Iterator[slice]:
        start, negated_norms = 0, -self._lengths
        while start < len(negated_norms):
            n_similar = (
                np.searchsorted(
                    negated_norms, _LENGTH_SHARE * negated_norms[start], side="right"
                )
                - start
            )
            stop = min(
                start + int(np.clip(n_similar, _FEWEST_ROWS, _MOST_ROWS)),
                len(negated_norms),
            )
            yield slice(start, stop)
            start = stop

    def _aligned(
        self,
        bucket: slice,
        focus_axes: np.ndarray,
        focus_angles: np.ndarray,
        threshold: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the query-vector pairs that could reach the cosine threshold.

        Two vectors' angles to any axis differ by no more than the angle between the vectors.
        """
        max_angle = np.arccos(threshold)[:, None] + _ROUNDING_TOLERANCE
        feasible = np.ones((len(focus_axes), bucket.stop - bucket.start), bool)
        for axes, query_angles in zip(focus_axes.T, focus_angles.T, strict=True):
            feasible &= (
                np.abs(self._angles[axes, bucket] - query_angles[:, None]) <= max_angle
            )
        return feasible

    def _verify(
        self,
        bucket: slice,
        queries: np.ndarray,
        query_indices: np.ndarray,
        candidate_mask: np.ndarray,
        min_score: np.ndarray,
        top_k: TopKCandidates,
    ) -> None:
        """Score candidates with one floating-point matrix product, then rescore potential top-k pairs exactly."""
        query_mask = candidate_mask.any(axis=1)
        vector_mask = candidate_mask.any(axis=0)
        query_indices = query_indices[query_mask]
        vector_indices = bucket.start + np.flatnonzero(vector_mask)
        products = queries[query_indices].astype(float) @ self._points[
            vector_indices
        ].T.astype(float)
        pairs = np.argwhere(
            candidate_mask[query_mask][:, vector_mask]
            & (products >= min_score[query_indices, None])
        )
        for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            query_idx, vector_idx = pairs[start : start + _PAIR_BATCH_SIZE].T
            query_idx = query_indices[query_idx]
            vector_idx = vector_indices[vector_idx]
            top_k.offer(
                query_idx,
                self._ids[vector_idx],
                -np.einsum("ij,ij->i", queries[query_idx], self._points[vector_idx]),
            )


def _axis_angles(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors / np.maximum(norms, 1)[:, None], -1, 1))
