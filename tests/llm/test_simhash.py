"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force Python reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from voltsift.llm.components import connected_components
from voltsift.llm.hamming_trees import HammingTree, build_covering_fields
from voltsift.llm.jobs import near_duplicates
from voltsift.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from voltsift.session import create_small_dataframe


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in parents}


def brute_force_components(fingerprints, max_distance=4):
    points = np.array(fingerprints, np.int64).view(np.uint64)
    pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    return reference_components(
        fingerprints, [(fingerprints[i], fingerprints[j]) for i, j in pairs]
    )


def reference_duplicate_groups(corpus):
    """Return (doc_id, signed fingerprint, group, minimum doc_id in the group) for each document."""
    fingerprints = [signed(reference_fingerprint(text)) for _, text in corpus]
    roots = brute_force_components(fingerprints)
    assignments = [
        (doc_id, value, roots[value])
        for (doc_id, _), value in zip(corpus, fingerprints, strict=True)
    ]
    min_id_by_group = {
        root: doc_id
        for doc_id, _, root in sorted(
            (row for row in assignments if row[0] is not None), reverse=True
        )
    }
    return [(*row, min_id_by_group.get(row[2])) for row in assignments]


def make_clustered_fingerprints():
    """Generate chains of similar fingerprints, a dense cluster, and a cluster that varies only in its high bits."""
    rng = random.Random(3)

    def flip_random_bits(value, n_flips, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, n_flips))

    fingerprints = [rng.getrandbits(64) for _ in range(1000)]
    for _ in range(1500):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.randint(3, 6))
        )
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(1, 5)) for _ in range(800)
    ]
    fingerprints += [
        flip_random_bits(fingerprints[1], rng.randint(1, 9), range(44, 64))
        for _ in range(500)
    ]
    return sorted(set(map(signed, fingerprints)))


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(shard_rows=200),
        SimHashSettings(trees=1, shard_rows=500),
        SimHashSettings(max_distance=6, shard_rows=900),
    ],
)
def test_sharded_edges_match_brute_force_components(spark, settings):
    fingerprints = make_clustered_fingerprints()
    edges = rows(
        build_fingerprint_edges(
            create_small_dataframe(spark, zip(fingerprints), "fingerprint long"),
            settings,
        )
    )
    assert reference_components(fingerprints, edges) == brute_force_components(
        fingerprints, settings.max_distance
    )


def test_triangle_inequality_prunes_most_shards():
    points = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    leaves = list(
        HammingTree(points, build_covering_fields(4, 3)[0], 4, 100).route(
            points, np.ones(len(points), bool)
        )
    )
    assert sum(is_primary.sum() for _, _, is_primary in leaves) == len(points)
    assert sum(len(routed_points) for _, routed_points, _ in leaves) < 0.04 * len(
        leaves
    ) * len(points)


def test_connected_components_on_path_star_and_random_graphs(spark, either_join):
    rng = random.Random(1)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(999, node) for node in range(500, 600)],
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    expected = reference_components([node for edge in edges for node in edge], edges)
    actual = rows(
        connected_components(
            create_small_dataframe(spark, edges, "one long, other long")
        )
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicates_job_matches_brute_force(spark, tiny_data):
    expected = reference_duplicate_groups(
        read_sample_rows(tiny_data, "documents", "doc_id", "text")
    )
    assert len({group for _, _, group, _ in expected}) < len(expected)
    expected_hex = [
        (doc_id, f"{value % 2**64:016x}", min_id)
        for doc_id, value, _, min_id in expected
    ]
    assert sorted(rows(near_duplicates(spark, tiny_data))) == sorted(expected_hex)


def make_rows_with_near_duplicates():
    return [
        *make_edge_case_rows(),
        *[(100 + i, f"{generate_text(9, 3000).upper()} {i}") for i in range(3)],
    ]


def test_assigns_groups_to_edge_case_rows(spark):
    actual = rows(
        find_near_duplicate_groups(
            documents(spark, make_rows_with_near_duplicates(), clashing=True)
        )
    )
    assert_same_rows(
        actual,
        [
            (doc_id, value, min_id)
            for doc_id, value, _, min_id in reference_duplicate_groups(
                make_rows_with_near_duplicates()
            )
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark, either_join):
    documents_df = documents(spark, make_rows_with_near_duplicates(), clashing=True)
    deduplicated_rows = rows(drop_near_duplicates(documents_df))
    min_id_by_group = {
        group: min_id
        for _, _, group, min_id in reference_duplicate_groups(
            make_rows_with_near_duplicates()
        )
    }
    assert sorted((row[0] for row in deduplicated_rows), key=str) == sorted(
        min_id_by_group.values(), key=str
    )
    assert set(deduplicated_rows) <= set(rows(documents_df))


def test_empty_input_returns_no_groups(spark):
    assert (
        rows(find_near_duplicate_groups(documents(spark, [])))
        == rows(drop_near_duplicates(documents(spark, [])))
        == []
    )
