"""Vantage-point trees that find all pairs of 64-bit fingerprints within a small Hamming distance.

Over all 64 bits, unrelated fingerprints are 32 +/- 4 apart, so a search of radius 4 would visit both sides of most
splits. Each tree therefore measures Hamming distance on one bit field, with a share of the radius: a pair
within 4 bits is within 1, 1 or 0 bits on the first, second or last third. Together, the trees find every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BITS = 64
_VANTAGE_TRIALS = 3
_LEAF_SIZE = 96
_QUERY_BATCH_SIZE = 2048


class BitField(NamedTuple):
    """A mask of the bits to compare, and the maximum Hamming distance allowed on them."""

    mask: int
    radius: int


class _Split(NamedTuple):
    """Points within ``threshold`` of ``vantage`` belong to node ``inner``, the others to node ``inner + 1``."""

    vantage: int
    field: BitField
    threshold: int
    inner: int


def build_covering_fields(max_distance: int, n_fields: int) -> list[BitField]:
    """Build bit fields such that any two fingerprints within ``max_distance`` are within the radius of at least one."""
    n_fields = min(n_fields, max_distance + 1)
    bit_groups = np.array_split(np.arange(_BITS), n_fields)
    radius_shares = np.array_split(np.arange(max_distance + 1), n_fields)
    return [
        BitField(sum(1 << int(bit) for bit in bits), len(share) - 1)
        for bits, share in zip(bit_groups, radius_shares, strict=True)
    ]


class HammingTree:
    """A vantage-point tree of distinct fingerprints. Uses all 64 bits where a node's points all match on ``field``."""

    def __init__(
        self, points: np.ndarray, field: BitField, max_distance: int, leaf_size: int
    ) -> None:
        self._splits: dict[int, _Split] = {}
        rng = np.random.default_rng(0)
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= leaf_size:
                continue
            split_field = (
                field
                if _hamming_distances(node_points, node_points[0], field).any()
                else BitField(2**_BITS - 1, max_distance)
            )
            candidates = node_points[
                rng.integers(len(node_points), size=_VANTAGE_TRIALS)
            ]
            _, threshold, vantage = min(
                _find_balanced_split(node_points, vantage, split_field)
                for vantage in candidates
            )
            split = self._splits[node] = _Split(
                vantage, split_field, threshold, 2 * len(self._splits) + 1
            )
            is_inner = (
                _hamming_distances(node_points, vantage, split_field) <= threshold
            )
            stack += [
                (split.inner, node_points[is_inner]),
                (split.inner + 1, node_points[~is_inner]),
            ]

    def route(
        self, points: np.ndarray, is_local: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each leaf's id, the indices of the points that belong to it or must search it, and a membership mask.

        By the triangle inequality, a point can only have a match across a split if it is within the radius of the
        threshold. Only one point of a pair needs to cross, so points leave their own path only towards the outer side.
        """
        stack = [(0, np.arange(len(points)), is_local)]
        while stack:
            node, indices, is_member = stack.pop()
            if not len(indices):
                continue
            if (split := self._splits.get(node)) is None:
                yield node, indices, is_member
                continue
            margin = (
                _hamming_distances(points[indices], split.vantage, split.field).astype(
                    np.int8
                )
                - split.threshold
            )
            visits_inner = (margin <= 0) | (~is_member & (margin <= split.field.radius))
            visits_outer = margin > -split.field.radius
            stack.append((split.inner, indices[visits_inner], is_member[visits_inner]))
            stack.append(
                (
                    split.inner + 1,
                    indices[visits_outer],
                    (is_member & (margin > 0))[visits_outer],
                )
            )


def find_shard_components(
    points: np.ndarray, is_local: np.ndarray, field: BitField, max_distance: int
) -> np.ndarray:
    """Match all ``points`` against the shard's local points; return the smallest index in each point's component.

    Pairs are merged by union-find as they are found, so a dense component takes no more memory than a sparse one.
    """
    parents = np.arange(len(points))
    tree = HammingTree(points[is_local], field, max_distance, _LEAF_SIZE)
    for _, indices, is_member in tree.route(points, is_local):
        members = indices[is_member]
        for start in range(0, len(indices), _QUERY_BATCH_SIZE):
            queries = indices[start : start + _QUERY_BATCH_SIZE]
            query_idx, member_idx = np.nonzero(
                np.bitwise_count(points[queries, None] ^ points[members])
                <= max_distance
            )
            _union_components(parents, queries[query_idx], members[member_idx])
    return _find_roots(parents, np.arange(len(points)))


def _hamming_distances(points: np.ndarray, vantage: int, field: BitField) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(field.mask))


def _find_balanced_split(
    points: np.ndarray, vantage: int, field: BitField
) -> tuple[int, int, int]:
    """Return ``(imbalance, threshold, vantage)`` for the split nearest the median that leaves neither side empty."""
    imbalance = np.abs(
        2 * np.cumsum(np.bincount(_hamming_distances(points, vantage, field)))[:-1]
        - len(points)
    )
    return int(imbalance.min()), int(imbalance.argmin()), int(vantage)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (unmerged := left != right).any():
        left = _find_roots(parents, left[unmerged])
        right = _find_roots(parents, right[unmerged])
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
