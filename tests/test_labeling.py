"""Tests for fault intervals and labels, using hand-computed cases and a brute-force reference."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import parse_utc, make_df, make_reading, make_report
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from voltsift.operators import intervals, pairing, range_join
from voltsift.operators.daily import aggregate_daily
from voltsift.operators.labeling import (
    count_by_label,
    build_fault_segments,
    build_fault_timeline,
    label_days,
    label_readings,
)
from voltsift.plans import labeling_sql
from voltsift.schema import FAULT_REPORTS, MEASUREMENTS
from voltsift.sources.inputs import InputFolder

REPORTS = [
    make_report("A", "2024-01-02 08:00", "2024-01-03 00:00", 2),
    make_report("A", "2024-01-02 08:00", "2024-01-03 00:00", 2),
    make_report("A", None, "2024-01-02 06:00", 10),
    make_report("B", "2024-01-05 00:00", None, 1),
    make_report("C", None, None, None),
    make_report("D", None, None, 0),
    make_report(None, None, None, 1),
]
EXPECTED_LABELS = [
    ("A", "2024-01-01 00:00", 1, "10"),
    ("A", "2024-01-02 07:50", 1, "10"),
    ("A", "2024-01-02 08:00", 1, "2+10"),
    ("A", "2024-01-02 08:00", 1, "2+10"),
    ("A", "2024-01-03 23:59:59.999999", 1, "2"),
    ("A", "2024-01-04 00:00", 0, "0"),
    ("a", "2024-01-02 08:00", 0, "0"),
    ("B", "2024-01-05 12:00", 1, "1"),
    ("C", "2024-01-02 08:00", 0, "0"),
    ("D", "2024-01-02 08:00", 1, "0"),
    ("D", None, 0, "0"),
    (None, "2024-01-02 08:00", 0, "0"),
]


@pytest.fixture
def readings(spark):
    return make_df(
        spark,
        MEASUREMENTS,
        [make_reading(eic, timestamp) for eic, timestamp, *_ in EXPECTED_LABELS],
    )


def get_active_fault_codes(reports, eic, timestamp):
    return sorted(
        {
            code
            for meter, start, end, code in reports
            if meter == eic
            and (start is None or start <= timestamp)
            and (end is None or timestamp.date() <= end.date())
        }
    )


def test_label_readings_assigns_expected_labels(spark, readings, either_join):
    labelled_df = label_readings(
        readings, build_fault_timeline(make_df(spark, FAULT_REPORTS, REPORTS))
    )
    assert_same_rows(
        rows(labelled_df.select("eic", "t_utc", "target_binary", "target_multiclass")),
        [
            (eic, parse_utc(timestamp), *labels)
            for eic, timestamp, *labels in EXPECTED_LABELS
        ],
    )


def test_empty_fault_log_labels_all_readings_healthy(spark, readings):
    labelled_df = label_readings(
        readings, build_fault_timeline(make_df(spark, FAULT_REPORTS, []))
    )
    assert rows(labelled_df.drop(*MEASUREMENTS)) == [([], 0, "0")] * readings.count()


def test_relabelling_overwrites_existing_labels(spark, readings):
    old_timeline, new_timeline = (
        build_fault_timeline(make_df(spark, FAULT_REPORTS, reports))
        for reports in (REPORTS, REPORTS[:1])
    )
    relabelled_df = label_readings(label_readings(readings, old_timeline), new_timeline)
    assert_same_rows(rows(relabelled_df), rows(label_readings(readings, new_timeline)))


def test_open_intervals_resolve_to_global_timestamp_bounds(spark, readings):
    actual = rows(
        intervals.resolve_intervals(make_df(spark, FAULT_REPORTS, REPORTS), readings)
    )
    assert sorted(actual) == [
        make_report("A", "2024-01-01 00:00", "2024-01-03 00:00", 10),
        make_report("A", "2024-01-02 08:00", "2024-01-04 00:00", 2),
        make_report("A", "2024-01-02 08:00", "2024-01-04 00:00", 2),
        make_report("B", "2024-01-05 00:00", "2024-01-05 12:00:01", 1),
        make_report("D", "2024-01-01 00:00", "2024-01-05 12:00:01", 0),
    ]


def test_open_bounds_stay_null_when_all_timestamps_are_null(spark):
    null_timestamp_df = make_df(spark, MEASUREMENTS, [make_reading("D", None)])
    reports_df = make_df(spark, FAULT_REPORTS, [make_report("D", None, None, 0)])
    assert rows(intervals.resolve_intervals(reports_df, null_timestamp_df)) == [
        ("D", None, None, 0)
    ]
    assert rows(pairing.interval_join(null_timestamp_df, reports_df)) == [
        (*make_reading("D", None), None, None, None)
    ]


@pytest.mark.parametrize("hot_above", [0, 15])
def test_interval_join_with_hot_keys_matches_sql(
    spark, awkward_data, either_join, hot_above
):
    inputs = InputFolder(spark, awkward_data)
    joined_df = pairing.interval_join(
        inputs.measurements(), inputs.fault_log(), hot_above
    )
    assert_matches_sql(joined_df, labeling_sql.READINGS_WITH_INTERVALS, awkward_data)


def test_overlapping_and_adjacent_reports_merge_into_one_segment(spark):
    starts = [parse_utc("2024-01-01") + timedelta(minutes=5 * i) for i in range(2880)]
    reports_df = make_df(
        spark, FAULT_REPORTS, [("A", start, start, 1) for start in starts]
    )
    assert rows(build_fault_segments(reports_df)) == [
        ("A", parse_utc("2024-01-01"), parse_utc("2024-01-11"), [1])
    ]


def test_very_long_fault_is_replicated_once_per_salt_bucket(spark):
    reports_df = make_df(
        spark, FAULT_REPORTS, [make_report("A", "0001-01-01", "9998-12-31", 1)]
    )
    join_keys = rows(
        build_fault_timeline(reports_df, for_days=True).rows.select("_key")
    )
    assert len(join_keys) == len(set(join_keys)) == range_join.SALT_BUCKETS


@pytest.mark.parametrize("origin", ["1969-06-01", "2024-01-01"])
def test_reading_and_day_labels_match_brute_force(spark, either_join, origin):
    rng = random.Random(origin)

    def random_timestamp():
        return parse_utc(origin) + timedelta(hours=6 * rng.randrange(4 * 400))

    reports = []
    for _ in range(200):
        start = random_timestamp()
        end = start + timedelta(
            hours=6 * rng.choice([-5, -1, 0, 3, 4, 30, 250, 256, 300])
        )
        reports.append((rng.choice("AAB"), start, end, rng.randrange(12)))
    reports += [("A", start := random_timestamp(), start, 30) for _ in range(150)]
    reports += [
        ("A", None, random_timestamp(), 20),
        ("B", random_timestamp(), None, 20),
    ]
    reading_keys = [(rng.choice("AABC"), random_timestamp()) for _ in range(3000)]
    readings_df = make_df(
        spark, MEASUREMENTS, [make_reading(*key) for key in reading_keys]
    )
    reports_df = make_df(spark, FAULT_REPORTS, reports)
    timeline = build_fault_timeline(reports_df)
    assert (
        timeline.rows.filter("_meter = 'A'").select("_key").distinct().count()
        >= range_join.SALT_BUCKETS
    )

    expected = [(*key, get_active_fault_codes(reports, *key)) for key in reading_keys]
    assert sorted(
        rows(
            label_readings(readings_df, timeline).select("eic", "t_utc", "fault_types")
        )
    ) == sorted(expected)

    codes_by_day = {}
    for eic, timestamp, codes in expected:
        codes_by_day.setdefault((eic, timestamp.date()), set()).update(codes)
    days_df = label_days(aggregate_daily(readings_df), timeline).select(
        "eic", "day", "fault_types"
    )
    assert sorted(rows(days_df)) == sorted(
        (*key, sorted(codes)) for key, codes in codes_by_day.items()
    )

    label_counts = rows(
        count_by_label(
            readings_df, timeline, {"n": F.count("*")}, ["eic", "fault_types"]
        )
    )
    assert {(eic, *codes): n for eic, codes, n in label_counts} == Counter(
        (eic, *codes) for eic, _, codes in expected
    )


def test_salting_scales_to_many_hot_keys(spark):
    timestamp_expr = "timestamp_seconds(id div 1200 * 2 * 86400)"
    reports_df = (
        spark.range(1200 * 30)
        .selectExpr("string(id % 1200)", timestamp_expr, timestamp_expr, "1L")
        .toDF(*FAULT_REPORTS)
    )
    timeline = build_fault_timeline(
        reports_df.union(
            make_df(spark, FAULT_REPORTS, [make_report("QUIET", None, None, 1)])
        )
    )
    bucket_counts_df = timeline.rows.groupBy("_meter").agg(
        F.count_distinct("_key").alias("lanes")
    )
    assert dict(rows(bucket_counts_df.groupBy("lanes").count())) == {
        range_join.SALT_BUCKETS: 1200,
        1: 1,
    }
    two_days_expr = "timestamp_seconds((40 + id div 1200) * 86400) AS t_utc"
    readings_df = spark.range(2400).selectExpr(
        "string(id % 1200) AS eic", two_days_expr
    )
    assert (
        label_readings(readings_df, timeline).filter("target_binary = 1").count()
        == 1200
    )
    joined_df = pairing.interval_join(readings_df, reports_df, hot_above=0)
    assert dict(rows(joined_df.groupBy("fault_type").count())) == {1: 1200, None: 1200}


def test_timeline_is_broadcast_at_100x_fault_log_size(spark, medium_data):
    reports_df = InputFolder(spark, medium_data).fault_log()
    replicated_df = reports_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(100), F.lit(199)))
    )
    assert build_fault_timeline(
        replicated_df.withColumn("eic", F.concat("eic", "copy"))
    ).is_broadcast
