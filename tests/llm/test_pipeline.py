"""Tests that each corpus pipeline stage correctly transforms the previous stage's output."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import collect_records, rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    plain_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.test_mixing import compute_expected_targets, count_words
from tests.llm.test_simhash import reference_duplicate_groups
from voltsift.llm.jobs import read_input
from voltsift.sources.tables import OutputFolder


def write_input_tables(corpus_df, labels_dir, data_dir):
    corpus_df.write.parquet(str(data_dir / "documents.parquet"))
    os.symlink(os.path.join(labels_dir, "labels.parquet"), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, small_data, tmp_path_factory):
    """Return the input rows and each stage's output for the sample corpus with edge-case rows and extra columns."""
    edge_case_df = documents(
        spark,
        [
            (doc_id and doc_id + 10_000, text)
            for doc_id, text in make_edge_case_rows()
            if doc_id != 0
        ],
    )
    corpus_df = with_conflicting_columns(
        read_input(spark, small_data, "documents").union(edge_case_df)
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run_pipeline(
        spark,
        write_input_tables(corpus_df, small_data, data_dir),
        str(data_dir / "out"),
    )
    output = OutputFolder(spark, str(data_dir / "out"))
    return {"input": collect_records(corpus_df)} | {
        name: collect_records(output.table(name).read())
        for name, _ in corpus_pipeline.STAGES
    }


def ids(records):
    return {row["doc_id"] for row in records}


def test_stages_return_unmodified_subset_of_input_rows(stages):
    row_sets = [
        {tuple(row.items()) for row in records}
        for records in list(stages.values())[:-1]
    ]
    assert all(
        after < before for before, after in zip(row_sets, row_sets[1:], strict=False)
    )


@pytest.mark.parametrize(
    ("before", "stage", "column", "bad", "caught"),
    [
        ("input", "toxicity", "toxic", 1, 0.8),
        ("toxicity", "quality", "quality", 0, 0.9),
    ],
)
def test_filters_drop_bad_documents_and_keep_clean_ones(
    stages, small_data, before, stage, column, bad, caught
):
    labels = read_sample_rows(small_data, "labels", "doc_id", column)
    input_ids = ids(stages[before])
    output_ids = ids(stages[stage])
    bad_ids, clean_ids = (
        {doc_id for doc_id, label in labels if label == value} & input_ids
        for value in (bad, 1 - bad)
    )
    assert len(bad_ids - output_ids) >= caught * len(bad_ids) and len(
        clean_ids & output_ids
    ) >= 0.99 * len(clean_ids)


def test_deduplication_keeps_one_document_per_group(stages):
    groups = reference_duplicate_groups(
        [(row["doc_id"], row["text"]) for row in stages["quality"]]
    )
    canonical_ids = {group: canonical_id for _, _, group, canonical_id in groups}
    assert Counter(row["doc_id"] for row in stages["near_duplicates"]) == Counter(
        canonical_ids.values()
    )


def test_mixing_approximates_targets_of_deduplicated_input(stages):
    _, targets = compute_expected_targets(
        [
            (row["doc_id"], row["text"], row["source"])
            for row in stages["near_duplicates"]
        ]
    )
    for source, target in targets.items():
        max_doc_words = max(
            count_words(row["text"])
            for row in stages["near_duplicates"]
            if row["source"] == source
        )
        sampled_words = sum(
            count_words(row["text"])
            for row in stages["mixing"]
            if row["source"] == source
        )
        assert sampled_words == pytest.approx(target, abs=max_doc_words)


def test_packing_includes_every_sampled_copy(stages):
    packed_tokens = Counter()
    expected_tokens = Counter()
    for piece in stages["packing"]:
        packed_tokens[piece["doc_id"]] += piece["length"]
    for row in stages["mixing"]:
        expected_tokens[row["doc_id"]] += len(plain_ids(row["text"]))
    assert packed_tokens == expected_tokens


def test_empty_corpus_produces_empty_output(spark, small_data, tmp_path):
    assert (
        rows(
            corpus_pipeline.run_pipeline(
                spark, write_input_tables(documents(spark, []), small_data, tmp_path)
            )
        )
        == []
    )
