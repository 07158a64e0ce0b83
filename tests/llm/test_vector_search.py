"""Tests for nearest-neighbour and maximum inner product search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from voltsift.llm.inner_products import NormBuckets, quantize, top_inner_products
from voltsift.llm.jobs import largest_inner_products, nearest_embeddings
from voltsift.llm.jobs_sql import LARGEST_QUANTIZED_PRODUCTS
from voltsift.llm.nearest import VantagePointTree, nearest_neighbours, recall
from voltsift.llm.vector_search import TopKCandidates
from voltsift.session import create_small_dataframe

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None, 0.0]),
    (902, [math.nan, 1.0, 1.0]),
    (903, [-math.inf, 1.0, 1.0]),
]
ZERO_VECTOR = (904, [0.0, -0.0, 0.0])


def make_valid_vectors():
    """Generate discrete vectors with frequent ties: a third identical, one duplicate row, and two of a different dimension."""
    values = np.random.default_rng(0).integers(1, 8, (240, 3)) / 4 - 1.125
    values[::3] = values[0]
    return [
        *enumerate(values.tolist()),
        (1, values[1].tolist()),
        (300, [1.0]),
        (301, [2.0]),
    ]


def make_edge_case_embeddings(spark):
    input_rows = [
        *make_valid_vectors(),
        *INVALID_VECTORS,
        ZERO_VECTOR,
        (None, [1.0, 1.0, 1.0]),
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, input_rows, "vec_id long, embedding array<float>")
    )


def brute_force_top_k(vectors, is_query, cost_fn, k):
    distinct_vectors = {(vec_id, tuple(vector)) for vec_id, vector in vectors}
    results = []
    for query_id, query in (row for row in distinct_vectors if is_query(row[0])):
        candidates = [
            (cost_fn(query, v), vec_id)
            for vec_id, v in distinct_vectors
            if vec_id != query_id and len(v) == len(query)
        ]
        results += [
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


def negative_product(left, right):
    return -sum(a * b for a, b in zip(left, right, strict=True))


def search_locally(index, points, n_queries, k):
    candidates = TopKCandidates(np.arange(n_queries), k, points.dtype)
    index.search(points[:n_queries], candidates)
    return [tuple(row.values()) for row in candidates.table().to_pylist()]


def drop_rank(results):
    return [(query_id, vec_id, cost) for query_id, _, vec_id, cost in sorted(results)]


def test_relaxation_one_is_exact_across_shards_and_blocks(spark):
    embeddings_df = make_edge_case_embeddings(spark)
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df, k=4, relaxation=1, shard_bytes=3000
    )
    assert_same_rows(
        rows(neighbours_df),
        brute_force_top_k(make_valid_vectors(), lambda _: True, math.dist, 4),
    )


def test_relaxation_reduces_comparisons_within_approximation_bound():
    points = np.random.default_rng(1).normal(size=(3000, 5))
    exact_tree, relaxed_tree = (
        VantagePointTree(np.arange(3000), points, relaxation) for relaxation in (1, 3)
    )
    expected = drop_rank(
        brute_force_top_k(enumerate(points), lambda vec_id: vec_id < 40, math.dist, 5)
    )
    assert_same_rows(search_locally(exact_tree, points, 40, 5), expected)
    actual = search_locally(relaxed_tree, points, 40, 5)
    assert all(
        exact[2] - 1e-12 <= approx[2] <= 3 * exact[2]
        for approx, exact in zip(actual, expected, strict=True)
    )
    assert relaxed_tree.comparisons < exact_tree.comparisons / 1.5 < 40 * 3000 / 3


def test_nearest_embeddings_meets_recall_target(spark, medium_data):
    vectors = read_sample_rows(medium_data, "embeddings", "vec_id", "embedding")
    expected = brute_force_top_k(
        vectors, lambda vec_id: vec_id % 100 == 0, math.dist, 10
    )
    actual = rows(nearest_embeddings(spark, medium_data))
    vectors_by_id = dict(vectors)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert all(
        score
        == pytest.approx(
            math.dist(vectors_by_id[query_id], vectors_by_id[vec_id]), rel=1e-12
        )
        for query_id, _, vec_id, score in actual
    )
    reference_recall = len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) / len(expected)
    schema = "query_id long, rank int, vec_id long, score double"
    result_dfs = [
        create_small_dataframe(spark, results, schema) for results in (actual, expected)
    ]
    assert (
        recall(*result_dfs) == pytest.approx(reference_recall)
        and reference_recall >= 0.9
    )


def test_inner_products_are_exact_across_shards_and_blocks(spark):
    quantized_df = make_edge_case_embeddings(spark).withColumn(
        "embedding", quantize(F.col("embedding"))
    )
    quantized_vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in [*make_valid_vectors(), ZERO_VECTOR]
    ]
    expected = [
        (*row[:3], -row[3])
        for row in brute_force_top_k(
            quantized_vectors, lambda _: True, negative_product, 4
        )
    ]
    assert sorted(
        rows(top_inner_products(quantized_df, quantized_df, k=4, shard_bytes=3000))
    ) == sorted(expected)


@pytest.mark.parametrize("scale", [20, 10**7])
def test_bucket_and_coordinate_pruning_preserve_exact_results(scale):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(2000, 12)) * rng.lognormal(0, 0.8, (2000, 1)) * scale
    ).astype(np.int64)
    buckets = NormBuckets(np.arange(2000), points)
    expected = brute_force_top_k(
        enumerate(points.tolist()), lambda vec_id: vec_id < 30, negative_product, 12
    )
    assert search_locally(buckets, points, 30, 12) == drop_rank(expected)
    assert buckets.pruned["bucket"] > 30 * 1000 and buckets.pruned["coordinate"] > 0


def test_prunes_small_norm_vectors_when_threshold_is_low():
    points = np.array([[0, 1], *[[100, 5]] * 32, [50, 0], [0, 6], *[[1, 1]] * 20])
    buckets = NormBuckets(np.arange(len(points)), points)
    assert search_locally(buckets, points, 1, 2) == [(0, 34, -6), (0, 1, -5)]
    assert buckets.pruned["length"] == 21


def test_excludes_vectors_whose_inner_products_could_overflow(spark):
    input_rows = [(1, [1e30]), (2, [1e9]), (3, [2.0**23]), (4, [-(2.0**23)])]
    embeddings_df = create_small_dataframe(
        spark, input_rows, "vec_id long, embedding array<float>"
    )
    embeddings_df = embeddings_df.withColumn("embedding", quantize(F.col("embedding")))
    assert sorted(rows(top_inner_products(embeddings_df, embeddings_df))) == [
        (3, 1, 4, -(2**62)),
        (4, 1, 3, -(2**62)),
    ]


def test_largest_inner_products_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        largest_inner_products(spark, small_data),
        LARGEST_QUANTIZED_PRODUCTS,
        small_data,
    )


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_returns_no_rows_when_either_input_is_empty(spark, search):
    df = create_small_dataframe(
        spark, [(1, [1, 2]), (2, [])], "vec_id long, embedding array<long>"
    )
    assert rows(search(df.limit(0), df)) == rows(search(df, df.limit(0))) == []
