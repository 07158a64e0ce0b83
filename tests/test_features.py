"""Tests for feature selection, correlation and label indexing."""

from collections import Counter

import pytest

from tests.building import INF, NAN, make_df
from tests.comparing import collect_records, rows
from voltsift.operators import features
from voltsift.operators.classes import LabelIndex
from voltsift.plans import features as jobs
from voltsift.session import overridden
from voltsift.sources.tables import OutputFolder


def test_selects_features_by_data_type(spark):
    schema = {
        "eic": "string",
        "b": "int",
        "target_binary": "int",
        "note": "string",
        "a": "double",
        "day": "date",
    }
    assert features.numeric_features(make_df(spark, schema, [])) == ["b", "a"]


def test_skipped_rows_are_reported(spark, awkward_data, tmp_path):
    n_assembled = jobs.assemble_features(spark, awkward_data, str(tmp_path)).count()
    assert n_assembled < 120
    assert rows(OutputFolder(spark, str(tmp_path)).table("skipped_days").read()) == [
        (120, 120 - n_assembled)
    ]


@pytest.mark.parametrize(
    "content", [[], [(1.0, 2.0)], [(1.0, 2.0), (3.0, NAN)], [(1.0, 2.0), (3.0, INF)]]
)
def test_undefined_correlations_are_null_off_the_diagonal(spark, content):
    correlations_df = features.correlation_matrix(
        make_df(spark, {"a": "double", "b": "double"}, content), ["a", "b"]
    )
    assert rows(correlations_df) == [
        ("a", "a", 1.0),
        ("a", "b", None),
        ("b", "a", None),
        ("b", "b", 1.0),
    ]


def test_pairs_with_constant_feature_rank_last(spark):
    df = make_df(
        spark, dict.fromkeys("zya", "double"), [(1, 3, 5), (2, 2, 5), (3, 1, 5)]
    )
    actual = rows(features.top_correlations(df, list("zya")))
    assert [(*row[:2], row[-1]) for row in actual] == [
        ("z", "y", 1),
        ("y", "a", 2),
        ("z", "a", 3),
    ]
    assert actual[0][2:4] == pytest.approx((-1, 1))


def test_labels_are_indexed_by_frequency_then_alphabetically(spark):
    label_index = LabelIndex.fit(make_df(spark, {"c": "string"}, zip("bbbbccaa")), "c")
    assert label_index.labels() == ["b", "a", "c"]
    indexed_df = label_index.index(
        make_df(spark, {"c": "string"}, zip(["c", "B", None])), "c", "i"
    )
    assert dict(rows(indexed_df)) == {"c": 2, "B": 3, None: 3}


def test_empty_label_index_treats_all_labels_as_unseen(spark):
    label_index = LabelIndex.fit(make_df(spark, {"c": "string"}, []), "c")
    assert rows(
        label_index.index(make_df(spark, {"c": "string"}, zip("a")), "c", "i")
    ) == [("a", 0)]


def test_label_indices_are_contiguous_across_partitions(spark):
    labels = [str(i * i % 1009 % 700) for i in range(5000)]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        label_index = LabelIndex.fit(make_df(spark, {"c": "string"}, zip(labels)), "c")
    counts = Counter(labels)
    assert label_index.table.rdd.getNumPartitions() > 1
    assert label_index.labels() == sorted(
        counts, key=lambda label: (-counts[label], label)
    )
    assert sorted(
        row["label_index"] for row in collect_records(label_index.table)
    ) == list(range(len(counts)))


@pytest.mark.parametrize("job", [jobs.binary_importance, jobs.multiclass_importance])
def test_feature_importance_identifies_fault_affected_channels(spark, small_data, job):
    importances = sorted(
        collect_records(job(spark, small_data)),
        key=lambda row: (-row["importance"], row["attribute"]),
    )
    assert [(row["rank"], row["selected"]) for row in importances] == [
        (rank, rank <= 20) for rank in range(1, 32)
    ]
    assert (
        sum(row["importance"] for row in importances) == pytest.approx(1)
        and importances[-1]["importance"] >= 0
    )
    ranked_features = [row["attribute"] for row in importances]
    assert {"u1_norm_avg", "i2_norm_avg"} <= set(
        ranked_features[:15]
    ) and "n_samples" in ranked_features[20:]
