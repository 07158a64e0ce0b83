"""DuckDB reference queries for the incremental jobs, written as full recomputations."""

from voltsift.plans.common_sql import (
    DELIVERED_READINGS,
    DAY_JOIN_CONDITION,
    VALID_CHANNELS,
    day_statistics_sql,
    labelled_days_sql,
    utc_date,
)
from voltsift.schema import statistic_columns

MERGED_DAY_STATISTICS = f"""
WITH readings AS (
    SELECT eic, t_utc, {VALID_CHANNELS}, false AS is_new FROM meter_readings
    UNION ALL
    SELECT eic, t_utc, {VALID_CHANNELS}, true FROM {DELIVERED_READINGS}
), actions AS (
    SELECT eic, {utc_date("t_utc")} AS day,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action
    FROM readings GROUP BY ALL
)
SELECT a.eic, a.day, n_samples, n_samples >= 144 AS is_complete, {", ".join(statistic_columns())},
       action AS merge_action
FROM {day_statistics_sql("readings")} a JOIN actions b ON {DAY_JOIN_CONDITION}"""

_EARLY_REPORTS = "(FROM fault_log WHERE logged_at IS NULL OR logged_at < TIMESTAMPTZ '2024-04-01 00:00:00+00')"

RELABELLED_DAYS = f"""
SELECT a.eic, a.day, a.target_binary AS old_binary, a.target_multiclass AS old_multiclass,
       b.target_binary, b.target_multiclass
FROM {labelled_days_sql(_EARLY_REPORTS)} a JOIN {labelled_days_sql()} b ON {DAY_JOIN_CONDITION}
WHERE a.target_binary <> b.target_binary OR a.target_multiclass <> b.target_multiclass"""
