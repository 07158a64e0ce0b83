"""Tests for physical plan properties that cannot be verified from query results on small inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, make_report
from voltsift.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from voltsift.operators.labeling import (
    build_fault_timeline,
    label_readings,
    partial_aggregates_by_label,
)
from voltsift.operators.sampling import stratified_sample
from voltsift.plans import cleaning, daily, evaluation, features, labeling, profiling
from voltsift.schema import FAULT_REPORTS
from voltsift.session import overridden

# Maximum shuffles allowed in each job's main pass; none shuffles raw readings. Sorting a report counts as one.
EXPECTED_SHUFFLES = {
    labeling.label_measurements: 0,
    labeling.interval_join: 0,
    labeling.reading_class_distribution: 2,
    cleaning.clean_measurements: 0,
    cleaning.cleaning_impact: 1,
    profiling.first_readings: 0,
    profiling.profile_measurements: 1,
    profiling.channel_profile_by_class: 1,
    profiling.day_completeness: 1,
    profiling.meter_data_quality: 2,
    daily.daily_statistics: 1,
    daily.daily_labels: 1,
    daily.skipped_days_by_class: 2,
    features.stratified_split: 0,
}


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_plan_has_single_scan_bounded_shuffles_and_codegen(spark, tiny_data, job):
    result_df = job(spark, tiny_data)
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_executed_plan(result_df)
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"\bExchange ", plan)) <= EXPECTED_SHUFFLES[job]
    assert not re.search("Python|Cartesian|NestedLoop|SortAggregate", plan)
    # An asterisk marks operators that use whole-stage code generation.
    assert plan.count("HashAggregate") == len(
        re.findall(r"\*\(\d+\) HashAggregate", plan)
    )


@pytest.mark.parametrize(
    "job",
    [
        labeling.reading_class_distribution,
        labeling.fault_coverage,
        daily.stage_row_counts,
    ],
)
def test_unused_channel_columns_are_pruned(spark, tiny_data, job):
    assert "u1_norm" not in get_executed_plan(job(spark, tiny_data))


def test_sampling_filter_is_pushed_below_label_join(spark, tiny_data):
    plan = get_executed_plan(
        stratified_sample(
            labeling.label_measurements(spark, tiny_data), ["t_utc"], {0: 0.1, 1: 0.2}
        )
    )
    assert re.search(r"Join.*\n.*Filter .*xxhash64.* < 0.2", plan)


def test_best_model_confusion_uses_single_scan(spark, tiny_data):
    result_df = evaluation.best_model_confusion(spark, tiny_data)
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_executed_plan(result_df).count("FileScan") == 1


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        for width, expected_join in (
            (10, "BroadcastHashJoin"),
            (5000, "SortMergeJoin"),
        ):
            lookup_df = broadcast_if_small(
                spark.range(3).withColumn("text", F.repeat(F.lit("x"), width))
            )
            assert expected_join in get_executed_plan(
                spark.range(10).join(lookup_df, "id", "left")
            )


@pytest.mark.parametrize("hot_meter", ["'HOT'", "NULL"])
def test_hot_key_triggers_skew_join_when_timeline_is_not_broadcast(spark, hot_meter):
    readings_df = spark.range(60_000, numPartitions=6).selectExpr(
        f"if(id % 2 = 0, {hot_meter}, string(id)) AS eic",
        "timestamp_seconds(id) AS t_utc",
    )
    skew_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with overridden(spark, skew_conf):
        labelled_df = label_readings(
            readings_df,
            build_fault_timeline(
                make_df(spark, FAULT_REPORTS, [make_report("HOT", None, None, 1)])
            ),
        )
        assert len(labelled_df.toArrow()) == 60_000
    assert "SortMergeJoin(skew=true)" in get_executed_plan(labelled_df)


def test_shuffle_join_preaggregates_readings_except_on_fault_start_days(spark):
    readings_df = spark.range(10 * 144).selectExpr(
        "'A' AS eic", "timestamp_seconds(id * 600) AS t_utc"
    )
    reports = [
        make_report("A", "1970-01-03 12:00", "1970-01-05", 1),
        make_report("A", "1970-01-08", None, 2),
    ]
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        partial_aggs_df = partial_aggregates_by_label(
            readings_df,
            build_fault_timeline(make_df(spark, FAULT_REPORTS, reports)),
            {"n": F.count("*")},
        )
        assert len(partial_aggs_df.toArrow()) == 9 + 144
    assert re.search(
        r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_count",
        get_executed_plan(partial_aggs_df),
    )
    assert dict(partial_aggs_df.groupBy("target_multiclass").sum("n").collect()) == {
        "0": 648,
        "1": 360,
        "2": 432,
    }
