"""Tests that every job with an exact, deterministic result matches its reference SQL query in DuckDB."""

import pytest

from tests.comparing import assert_matches_sql
from voltsift.operators.joins import BROADCAST_LIMIT_SETTING
from voltsift.plans import (
    cleaning,
    cleaning_sql,
    daily,
    daily_sql,
    diagnosis,
    diagnosis_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    labeling,
    labeling_sql,
    profiling,
    profiling_sql,
    updates,
    updates_sql,
)
from voltsift.session import overridden
from voltsift.streaming import days, monitors, readings, results_sql

SQL_BY_JOB = {
    ingest.read_measurements: ingest_sql.READINGS_WITHOUT_DEVICE,
    ingest.truncate_nanosecond_times: ingest_sql.TRUNCATED_DELIVERY,
    ingest.prepare_readings_copy: ingest_sql.LOSSLESS_DELIVERY,
    ingest.admit_raw_delivery: ingest_sql.DELIVERY_RECEIPT,
    ingest.coerce_fault_sheet: ingest_sql.TYPED_FAULT_SHEET,
    labeling.time_bounds: labeling_sql.TIME_BOUNDS,
    labeling.resolve_intervals: labeling_sql.FAULT_INTERVALS,
    labeling.fault_combination_periods: labeling_sql.COMBINATION_PERIODS,
    labeling.interval_join: labeling_sql.READINGS_WITH_INTERVALS,
    labeling.label_measurements: labeling_sql.LABELLED_READINGS,
    labeling.reading_class_distribution: labeling_sql.READINGS_PER_CLASS,
    labeling.fault_log_audit: labeling_sql.REPORT_DEFECTS,
    labeling.fault_coverage: labeling_sql.REPORT_COVERAGE,
    labeling.fault_type_summary: labeling_sql.FAULT_TYPE_TOTALS,
    profiling.first_readings: profiling_sql.EARLIEST_READINGS,
    profiling.describe_valid_values: profiling_sql.VALID_VALUE_STATISTICS,
    profiling.channel_profile_by_class: profiling_sql.CHANNEL_STATISTICS_PER_CLASS,
    profiling.meter_data_quality: profiling_sql.METER_QUALITY,
    profiling.day_completeness: profiling_sql.DAY_COMPLETENESS,
    cleaning.iqr_fences_exact: cleaning_sql.EXACT_FENCES,
    cleaning.clip_outliers: cleaning_sql.CLIPPED_READINGS,
    cleaning.impute_median: cleaning_sql.MEDIAN_FILLED_READINGS,
    cleaning.clean_nan_as_missing: cleaning_sql.CLEANED_WITH_NAN_AS_MISSING,
    cleaning.clean_new_delivery: cleaning_sql.CLEANED_DELIVERY,
    cleaning.cleaning_impact: cleaning_sql.CLEANING_OUTCOMES,
    daily.daily_statistics: daily_sql.DAY_STATISTICS,
    daily.daily_labels: daily_sql.DAY_LABELS,
    daily.daily_class_distribution: daily_sql.COMPLETE_DAYS_PER_CLASS,
    daily.class_attrition_report: daily_sql.CLASS_ATTRITION,
    daily.daily_profiles_exact: daily_sql.EXACT_DAY_PROFILES,
    daily.skipped_days_by_class: daily_sql.FLAT_DAYS_PER_CLASS,
    updates.refresh_daily_statistics: updates_sql.MERGED_DAY_STATISTICS,
    updates.relabel_after_late_reports: updates_sql.RELABELLED_DAYS,
    features.assemble_features: features_sql.FEATURE_VECTORS,
    features.correlation_matrix: features_sql.FEATURE_CORRELATIONS,
    features.top_correlations: features_sql.STRONGEST_CORRELATIONS,
    features.index_labels: features_sql.DAY_CLASS_INDICES,
    features.index_unseen_labels: features_sql.SCORED_LABEL_INDICES,
    evaluation.confusion_counts: evaluation_sql.CONFUSION_CELLS,
    evaluation.class_metrics: evaluation_sql.CLASS_SCORES,
    evaluation.weighted_metrics: evaluation_sql.WEIGHTED_SCORES,
    evaluation.matthews_correlation: evaluation_sql.MATTHEWS_CORRELATIONS,
    evaluation.rank_models: evaluation_sql.MODEL_RANKS,
    evaluation.best_model_confusion: evaluation_sql.BEST_MODEL_CONFUSION,
    evaluation.accuracy_by_meter: evaluation_sql.ACCURACY_PER_METER,
    diagnosis.delivery_drift: diagnosis_sql.CHANNEL_DRIFT,
    readings.stream_prepare_readings: results_sql.DATED_DELIVERY,
    readings.stream_label_measurements: labeling_sql.LABELLED_READINGS,
    days.stream_daily_profiles: results_sql.DELIVERY_DAY_FEATURES,
    monitors.stream_missing_profile: results_sql.MISSING_PER_DAY,
    monitors.stream_model_metrics: results_sql.POOLED_MODEL_SCORES,
}
JOBS_WITH_JOINS = [
    labeling.interval_join,
    labeling.label_measurements,
    labeling.fault_log_audit,
    labeling.fault_coverage,
    labeling.fault_type_summary,
    labeling.reading_class_distribution,
    profiling.channel_profile_by_class,
    cleaning.cleaning_impact,
    daily.daily_labels,
    daily.class_attrition_report,
    updates.refresh_daily_statistics,
    updates.relabel_after_late_reports,
    features.index_labels,
    readings.stream_label_measurements,
]


@pytest.fixture(scope="module", params=["tiny_data", "awkward_data"])
def comparisons(request, spark, run_ahead):
    data_dir = request.getfixturevalue(request.param)
    return run_ahead(
        lambda job: assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
    )


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize("joining_job", JOBS_WITH_JOINS)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_data, joining_job
):
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        assert_matches_sql(
            joining_job(spark, awkward_data), SQL_BY_JOB[joining_job], awkward_data
        )
