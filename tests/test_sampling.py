"""Tests for stratified sampling and train/test splits."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import (
    make_arrow_table,
    make_day_readings,
    make_df,
    make_reading,
    write_part,
)
from tests.comparing import assert_matches_sql, collect_records, rows
from voltsift.functions.draws import hash_to_long
from voltsift.operators import sampling
from voltsift.plans import features, labeling, labeling_sql
from voltsift.plans.ingest import store_converted_delivery
from voltsift.schema import FAULT_REPORTS, MEASUREMENTS
from voltsift.session import overridden
from voltsift.sources.inputs import InputFolder
from voltsift.sources.tables import OutputFolder


def test_samples_about_ten_percent_per_class_meter_and_day(spark, small_data, tmp_path):
    sample = collect_records(
        labeling.stratified_sample(spark, small_data, str(tmp_path))
    )
    population = collect_records(
        labeling.label_measurements(spark, small_data).select(*sample[0])
    )
    assert not Counter(map(str, sample)) - Counter(map(str, population))
    for key_fn in (
        lambda r: r["target_binary"],
        lambda r: r["eic"],
        lambda r: r["t_utc"] and r["t_utc"].date(),
    ):
        sample_counts = Counter(map(key_fn, sample))
        for key, size in Counter(map(key_fn, population)).items():
            assert abs(sample_counts[key] - size / 10) <= 2 * math.sqrt(size) + 5
    reported_counts = rows(
        OutputFolder(spark, str(tmp_path)).table("sample_classes").read()
    )
    assert dict(reported_counts) == Counter(row["target_binary"] for row in sample)


def test_sample_is_independent_of_file_splits_and_join_strategy(spark, awkward_data):
    baseline = Counter(map(str, rows(labeling.stratified_sample(spark, awkward_data))))
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionNum": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            Counter(map(str, rows(labeling.stratified_sample(spark, awkward_data))))
            == baseline
        )


def test_sample_class_distribution_matches_sample_counts(spark, awkward_data):
    distribution_df = labeling.sample_class_distribution(spark, awkward_data)
    assert_matches_sql(
        distribution_df.drop("n_sampled"), labeling_sql.READINGS_PER_CLASS, awkward_data
    )
    sample_counts_df = (
        labeling.stratified_sample(spark, awkward_data).groupBy("target_binary").count()
    )
    assert sorted(
        rows(distribution_df.groupBy("target_binary").sum("n_sampled"))
    ) == sorted(rows(sample_counts_df))


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    write_part(
        tmp_path,
        "meter_readings",
        MEASUREMENTS,
        [make_reading("A", "2024-01-01")] * 5000,
    )
    write_part(tmp_path, "fault_log", FAULT_REPORTS, [])
    assert 400 < labeling.stratified_sample(spark, str(tmp_path)).count() < 600


def test_device_partitions_are_sampled_independently(spark, tmp_path):
    day_table = make_arrow_table(
        MEASUREMENTS, make_day_readings("POOL", "2024-01-01", [1.0] * 144)
    )
    for device in range(64):
        partition_dir = tmp_path / "meter_readings.parquet" / f"elektromer={device}"
        partition_dir.mkdir(parents=True)
        pq.write_table(day_table, partition_dir / "part-0.parquet")
    write_part(tmp_path, "fault_log", FAULT_REPORTS, [])
    sample_counts = Counter(
        row["t_utc"]
        for row in collect_records(labeling.stratified_sample(spark, str(tmp_path)))
    )
    assert (
        max(sample_counts.values()) < 20
        and abs(sample_counts.total() - 64 * 14.4) <= 2 * math.sqrt(64 * 144) + 5
    )


def test_reingesting_delivery_produces_same_sample(spark, awkward_data):
    raw_df = InputFolder(spark, awkward_data).raw_readings()
    first_df, second_df = (
        store_converted_delivery(raw_df, OutputFolder(spark)).filter("in_sample")
        for _ in range(2)
    )
    assert (
        Counter(map(str, rows(first_df)))
        == Counter(map(str, rows(second_df)))
        != Counter()
    )


def test_max_groups_is_enforced_and_configurable(spark):
    df = spark.range(15).selectExpr("id", "id % 3 AS class")
    with pytest.raises(ValueError, match="max_groups"):
        sampling.stratified_split(df, ["id"], "class", max_groups=2)
    assert (
        sampling.stratified_split(df, ["id"], "class", max_groups=3)
        .filter("is_train")
        .count()
        == 12
    )


def test_sample_supports_per_class_fractions(spark):
    df = spark.range(9000).selectExpr("id", "id % 3 AS class")
    sample_counts = dict(
        sampling.stratified_sample(df, ["id"], {0: 0.1, 1: 1.0}, "class")
        .groupBy("class")
        .count()
        .collect()
    )
    assert (
        230 < sample_counts[0] < 370
        and sample_counts[1] == 3000
        and 2 not in sample_counts
    )


@pytest.mark.parametrize(
    "fraction, expected", [(0.8, [0, 3, 4, 8]), (0.7, [0, 2, 3, 7])]
)
def test_split_sizes_are_exact_in_small_classes(spark, fraction, expected):
    classes = [None] + ["a"] * 4 + ["b"] * 5 + ["c"] * 10
    df = make_df(spark, {"id": "bigint", "c": "string"}, enumerate(classes))
    split_df = sampling.stratified_split(df, ["id"], "c", fraction)
    sizes_df = split_df.groupBy("class_count").agg(
        F.count_if("is_train"), sampling.training_size(F.count("*"), fraction)
    )
    assert sorted(map(tuple, sizes_df.collect())) == list(
        zip([1, 4, 5, 10], expected, expected)
    )


def test_split_matches_per_class_hash_ranking(spark):
    df = spark.range(300_000, numPartitions=7).selectExpr(
        "id", "int(id % 10 < 3) AS class"
    )
    hash_rank = F.row_number().over(
        Window.partitionBy("class").orderBy(hash_to_long(["id"], sampling.SEED).desc())
    )
    split_df = sampling.stratified_split(df, ["id"], "class").withColumn(
        "place", hash_rank
    )
    assert split_df.filter("is_train != (place * 5 <= class_count * 4)").count() == 0


def test_split_depends_on_seed_and_handles_empty_input(spark):
    df = spark.range(100).selectExpr("id", "0 AS class")
    first_split, second_split = (
        rows(sampling.stratified_split(df, ["id"], "class", seed=seed))
        for seed in (1, 2)
    )
    assert first_split != second_split
    assert rows(sampling.stratified_split(df.limit(0), ["id"], "class")) == []


def test_split_is_not_biased_by_meter_or_month(spark, small_data):
    split_df = features.stratified_split(spark, small_data)
    for group_col in ("eic", F.month("day")):
        for _, size, n_train in (
            split_df.groupBy(group_col)
            .agg(F.count("*"), F.count_if("is_train"))
            .collect()
        ):
            assert abs(n_train - 0.8 * size) <= 3 * math.sqrt(size) + 2


def test_class_balance_counts_are_consistent(spark, small_data):
    balance = collect_records(features.split_class_balance(spark, small_data))
    assert all(row["n_train"] + row["n_test"] == row["n_days"] for row in balance)
    assert all(row["missing_from_train"] == (row["n_train"] == 0) for row in balance)
    for label in (0, 1):
        class_rows = [row for row in balance if row["target_binary"] == label]
        assert (
            sum(row["n_train"] for row in class_rows)
            == sum(row["n_days"] for row in class_rows) * 4 // 5
        )
