"""Tests for mixing targets, quotas and sampled word counts against a pure Python reference implementation."""

import heapq
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_records, rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from voltsift.llm.jobs import mix_sources
from voltsift.llm.mixing import (
    WORD_PATTERN,
    MixingSettings,
    assign_cyclic_weights,
    mix_documents,
    plan_mixture,
)
from voltsift.session import create_small_dataframe

SETTINGS = MixingSettings(blocks_per_shard=500)


def count_words(text):
    return len(re.findall(WORD_PATTERN, text or ""))


def compute_expected_targets(corpus):
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += count_words(text)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        rate = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sources if source not in capped
        )
        newly_capped = {
            s: 3.0 * sizes[s]
            for s in sources
            if s not in capped and weights[s] * rate > 3 * sizes[s]
        }
        if not newly_capped:
            return sizes, {
                source: capped.get(source, weights[source] * rate) for source in sources
            }
        capped |= newly_capped


def assert_matches_targets(records, corpus, tolerance):
    sizes, targets = compute_expected_targets(corpus)
    expected = Counter(
        (doc_id, count_words(text), source) for doc_id, text, source in corpus
    )
    assert (
        Counter((row["doc_id"], row["size"], row["source"]) for row in records)
        == expected
    )
    for row in records:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 3 * row["size"]
    for source, target in targets.items():
        assert sum(
            row["taken"] for row in records if row["source"] == source
        ) == pytest.approx(target, abs=tolerance)


def make_edge_case_corpus():
    """Build a corpus with dominant, null, tiny and zero-word sources, named to exercise code point ordering."""
    sources = ["hot", None, "hot", "Zebra", "\U0001f600", "hot", "～"]
    regular_rows = [
        (1000 + i, generate_text(i, 100 + i), sources[i % 7]) for i in range(140)
    ]
    tiny_source_rows = [(2000, "few words", ""), (2001, "a", "é"), (2002, None, "b")]
    return [
        *[(*row, "hot") for row in make_edge_case_rows()],
        *regular_rows,
        *tiny_source_rows,
    ]


@pytest.fixture(scope="module")
def mixture(spark):
    edge_case_df = documents(spark, make_edge_case_corpus(), clashing=True)
    return plan_mixture(edge_case_df, assign_cyclic_weights(edge_case_df), SETTINGS)


def test_edge_case_sources_are_within_one_block_of_targets(mixture):
    assert_matches_targets(
        collect_records(mixture.taken()), make_edge_case_corpus(), mixture.block_words
    )


def test_shard_quotas_match_sainte_lague_apportionment(mixture):
    (sizes, targets), block_words = (
        compute_expected_targets(make_edge_case_corpus()),
        mixture.block_words,
    )
    quotient_heap = sorted(
        (-target, index, source)
        for index, (source, target) in enumerate(targets.items())
    )
    allocated_blocks, expected = Counter(), Counter()
    for block_index in range(round(sizes.total() / block_words)):
        _, index, source = heapq.heappop(quotient_heap)
        allocated_blocks[source] += 1
        expected[block_index // 500, source] += 1
        if allocated_blocks[source] * block_words < 3 * sizes[source]:
            heapq.heappush(
                quotient_heap,
                (-targets[source] / (2 * allocated_blocks[source] + 1), index, source),
            )
    assert {
        (shard, source): blocks for shard, source, blocks in rows(mixture.quotas())
    } == expected


def test_blocks_are_uniform_in_size_and_within_document_bounds(mixture):
    word_counts = Counter()
    for piece in collect_records(mixture.pieces):
        assert (
            0
            <= piece["first_word"]
            < piece["first_word"] + piece["n_words"]
            <= piece["size"]
        )
        word_counts[piece["source"], piece["seat"]] += piece["n_words"]
    partial_block_sources = [
        source
        for (source, _), count in word_counts.items()
        if count != mixture.block_words
    ]
    assert max(word_counts.values()) == mixture.block_words and len(
        partial_block_sources
    ) == len(set(partial_block_sources))


def test_sampling_is_deterministic_per_seed(spark, mixture):
    edge_case_df = documents(spark, make_edge_case_corpus()[::-1]).repartition(5)
    weights_df = assign_cyclic_weights(edge_case_df)
    plans = (
        mixture,
        plan_mixture(edge_case_df, weights_df, SETTINGS),
        plan_mixture(edge_case_df, weights_df, MixingSettings(seed=1)),
    )
    baseline, same_seed, different_seed = (
        Counter(rows(plan.taken().select("doc_id", "taken"))) for plan in plans
    )
    assert baseline == same_seed != different_seed


def test_job_matches_weighted_targets(spark, tiny_data):
    corpus = read_sample_rows(tiny_data, "documents", "doc_id", "text", "source")
    assert_matches_targets(
        collect_records(mix_sources(spark, tiny_data)), corpus, tolerance=5
    )


def test_upsamples_and_downsamples_whole_rows(spark):
    sources = ["large"] * 6 + ["small", None, "unlisted", "unlisted"]
    corpus = [(i or None, generate_text(i, 10), sources[i % 10]) for i in range(200)]
    df = documents(spark, [*corpus, (300, None, "small")], clashing=True)
    weights_df = create_small_dataframe(
        spark,
        [("large", 1.0), ("small", 9.0), (None, 0.4)],
        "source string, weight double",
    )
    mixed_rows = rows(mix_documents(df, weights_df))
    assert set(mixed_rows) <= set(rows(df))
    assert Counter(row[3] for row in mixed_rows) == pytest.approx(
        {"large": 100, "small": 60, None: 40}, abs=1
    )
    assert max(Counter(row for row in mixed_rows if row[3] == "large").values()) == 1


def test_meets_targets_smaller_than_half_a_block(spark):
    large_df = spark.range(1800).select(
        F.col("id").alias("doc_id"), F.lit("a " * 10_000).alias("text")
    )
    small_df = documents(
        spark,
        [
            (2000, generate_text(0, 100), "tiny"),
            (2001, generate_text(1, 5000), "slight"),
        ],
    )
    df = large_df.withColumn("source", F.lit("large")).union(
        small_df.select("doc_id", "text", "source")
    )
    weights_df = create_small_dataframe(
        spark,
        [("large", 1.0), ("tiny", 1.0), ("slight", 1e-6)],
        "source string, weight double",
    )
    plan = plan_mixture(df, weights_df)
    assert plan.block_words == 1024
    sampled_words = dict(
        rows(plan.taken().filter("source != 'large'").select("source", "taken"))
    )
    assert sampled_words == {"tiny": 300, "slight": 19}
    block_indices = sorted(
        block_index for block_index, in rows(plan.seats.select("seat"))
    )
    assert block_indices == list(range(len(block_indices)))
    doc_counts = dict(rows(mix_documents(df, weights_df).groupBy("source").count()))
    assert (doc_counts["tiny"], doc_counts["slight"]) == (3, 1)


@pytest.mark.parametrize("corpus", [[], [(1, None, "a"), (2, " ", None)]])
def test_corpus_without_words_produces_empty_mixture(spark, corpus):
    df = documents(spark, corpus)
    result_df = plan_mixture(df, assign_cyclic_weights(df)).taken()
    assert rows(result_df.select("size", "target", "taken")) == [(0, 0.0, 0)] * len(
        corpus
    )
