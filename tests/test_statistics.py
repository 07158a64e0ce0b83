"""Tests for channel profiles and daily statistics, using hand-computed cases and NumPy as the reference."""

import random

import numpy as np
import pytest

from tests.building import INF, NAN, make_day_readings, make_df, make_reading
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    rows,
    run_sql,
)
from voltsift.functions.moments import POOLED_STATISTICS
from voltsift.operators import daily, profiling
from voltsift.plans import daily_sql
from voltsift.plans.cleaning import clean_measurements
from voltsift.plans.daily import build_daily_profiles, stage_row_counts
from voltsift.plans.labeling import stratified_sample
from voltsift.plans.profiling import profile_measurements
from voltsift.schema import MEASUREMENTS
from voltsift.sources.tables import OutputFolder

# Input values and expected statistics: missing count, count, mean, stddev, min, p25, p50, p75, max, skewness, kurtosis.
PROFILES = {
    "plain": (
        [1, 2, 4, 9],
        (0, 4, 4.0, (38 / 3) ** 0.5, 1.0, 1.0, 2.0, 4.0, 9.0, 22.5 / 9.5**1.5, -1.0),
    ),
    "flat": (
        [0.1, 0.1, 0.1, None],
        (1, 3, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1, None, None),
    ),
    "single": (
        [3, None, None, None],
        (3, 1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0, None, None),
    ),
    "empty": ([None] * 4, (4, 0, *[None] * 9)),
    "with_nan": ([1, 2, NAN, NAN], (2, 4, NAN, NAN, 1.0, 1.0, 2.0, NAN, NAN, NAN, NAN)),
    "with_infinity": (
        [1, 2, 3, INF],
        (0, 4, INF, NAN, 1.0, 1.0, 2.0, 3.0, INF, NAN, NAN),
    ),
}


def shape(values):
    deviations = values - np.mean(values)
    deviations -= np.mean(deviations)
    variance = np.mean(deviations**2)
    return (
        np.mean(deviations**3) / variance**1.5,
        np.mean(deviations**4) / variance**2 - 3,
    )


def test_describe_channels_returns_expected_statistics(spark):
    df = make_df(
        spark,
        dict.fromkeys(PROFILES, "double"),
        zip(*[values for values, _ in PROFILES.values()]),
    )
    actual = rows(profiling.describe_channels(df, list(PROFILES)))
    assert_same_rows(
        actual, [(name, *expected) for name, (_, expected) in PROFILES.items()]
    )


def test_moments_are_numerically_stable_with_large_mean(spark):
    values = 1e9 + np.random.default_rng(1).exponential(size=2000)
    (profile,) = collect_records(
        profiling.describe_channels(make_df(spark, {"x": "double"}, zip(values)), ["x"])
    )
    assert (profile["skewness"], profile["kurtosis"]) == pytest.approx(
        shape(values), rel=1e-9
    )


def test_profile_matches_numpy(spark, awkward_data):
    readings = run_sql("FROM meter_readings", awkward_data)
    for row in collect_records(profile_measurements(spark, awkward_data)):
        values = np.sort(readings[row["attribute"]].drop_null().to_numpy())
        assert row["n_values"] == len(values)
        assert row["n_missing"] == len(readings) - np.sum(~np.isnan(values))
        assert row["min_value"] == values[0]
        assert np.isnan(
            [
                row[name]
                for name in ("mean", "stddev", "max_value", "skewness", "kurtosis")
            ]
        ).all()
        for name, probability in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert row[name] == values[int(np.ceil(probability * len(values))) - 1]


def test_constant_day_has_null_skewness_and_kurtosis_after_repartition(spark):
    readings_df = make_df(
        spark, MEASUREMENTS, make_day_readings("A", "2024-01-01", [0.1] * 144)
    ).repartition(7)
    (day,) = collect_records(
        daily.aggregate_daily(readings_df, daily.channel_aggregates())
    )
    assert (day["u1_norm_skewness"], day["u1_norm_kurtosis"]) == (None, None)


def test_completeness_counts_rows_not_distinct_time_slots(spark):
    readings = [
        row
        for size in (143, 144, 145)
        for row in make_day_readings(str(size), "2024-01-01", [1.0] * size)
    ]
    readings += (
        make_day_readings("repeats", "2024-01-01", [1.0] * 72) * 2
        + [make_reading("untimed", None)] * 144
    )
    actual = rows(
        daily.day_completeness(make_df(spark, MEASUREMENTS, readings)).drop("day")
    )
    assert sorted(actual) == [
        ("143", 143, 143, False, False),
        ("144", 144, 144, True, False),
        ("145", 145, 144, True, False),
        ("repeats", 144, 72, True, True),
        ("untimed", 144, 0, True, True),
    ]


def test_merged_daily_aggregates_match_full_aggregation(spark):
    rng = random.Random(3)
    batches_by_meter = {
        "noisy": (
            [rng.gauss(1, 1e-4) for _ in range(100)],
            [rng.gauss(1, 1e-3) for _ in range(40)],
        ),
        "both flat": ([0.1] * 3, [0.1] * 7),
        "flat apart": ([0.1] * 3, [0.7] * 7),
        "singles": ([1.0], [2.0]),
        "one empty": ([None], [1.0, 2.0, 9.0]),
        "both empty": ([None], [None]),
        "one side": ([], [1.0, 2.0, 9.0]),
        "infinite": ([INF], [1.0, 2.0]),
        "all infinite": ([INF], [INF, INF]),
        "opposite": ([INF, 1.0], [-INF]),
    }

    def aggregate_batches(*indices):
        values = {
            eic: [value for i in indices for value in batches[i]]
            for eic, batches in batches_by_meter.items()
        }
        readings = [
            row
            for eic in batches_by_meter
            for row in make_day_readings(eic, "2024-01-01", values[eic])
        ]
        aggregates = daily.channel_aggregates(["u1_norm"], POOLED_STATISTICS)
        return daily.aggregate_daily(
            make_df(spark, MEASUREMENTS, readings), aggregates
        ).drop("last_time")

    merged_df = daily.merge_daily_aggregates(
        aggregate_batches(0).union(aggregate_batches(1)), ["u1_norm"]
    )
    assert_same_rows(rows(merged_df), rows(aggregate_batches(0, 1)))


def test_daily_profiles_match_cleaned_readings(spark, awkward_data, tmp_path):
    days_df = build_daily_profiles(spark, awkward_data, str(tmp_path))
    select_list = "eic, day, n_samples, target_binary, target_multiclass"
    query = f"SELECT {select_list} FROM ({daily_sql.EXACT_DAY_PROFILES})"
    assert_matches_sql(days_df.select(select_list.split(", ")), query, awkward_data)
    class_counts_df = OutputFolder(spark, str(tmp_path)).table("day_classes").read()
    assert_matches_sql(class_counts_df, daily_sql.COMPLETE_DAYS_PER_CLASS, awkward_data)

    values_by_day = {}
    for eic, timestamp, value in rows(
        clean_measurements(spark, awkward_data).select("eic", "t_utc", "i2_norm")
    ):
        values_by_day.setdefault((eic, timestamp and timestamp.date()), []).append(
            value
        )
    for eic, day, *actual in rows(
        days_df.select("eic", "day", days_df.colRegex("`i2_norm_.*`"))
    ):
        values = np.array(values_by_day[eic, day])
        assert actual == pytest.approx(
            [values.mean(), values.max(), values.min(), *shape(values)]
        )


def test_stage_row_counts_match_stage_outputs(spark, awkward_data):
    class_sizes = run_sql(
        f"SELECT n_days FROM ({daily_sql.FLAT_DAYS_PER_CLASS})", awkward_data
    )["n_days"].to_pylist()
    n_train = sum(size * 4 // 5 for size in class_sizes)
    assert collect_records(stage_row_counts(spark, awkward_data)) == [
        {
            "n_measurements": len(run_sql("FROM meter_readings", awkward_data)),
            "n_faults": len(
                run_sql(
                    "FROM fault_log WHERE eic IS NOT NULL AND fault_type IS NOT NULL",
                    awkward_data,
                )
            ),
            "n_sample": stratified_sample(spark, awkward_data).count(),
            "n_days": sum(class_sizes),
            "n_train": n_train,
            "n_test": sum(class_sizes) - n_train,
        }
    ]
