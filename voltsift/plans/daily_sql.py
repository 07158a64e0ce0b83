"""DuckDB reference queries for the daily aggregation jobs."""

from voltsift.plans.common_sql import (
    DAY_JOIN_CONDITION,
    VALID_READINGS,
    clean_readings_sql,
    day_statistics_sql,
    render_per_channel,
    labelled_days_sql,
    labelled_readings_sql,
)
from voltsift.schema import statistic_columns

DAY_STATISTICS = f"SELECT * FROM {day_statistics_sql(VALID_READINGS)}"

DAY_LABELS = f"SELECT * EXCLUDE (n_samples) FROM {labelled_days_sql()}"

COMPLETE_DAYS_PER_CLASS = f"""
SELECT target_binary, target_multiclass, count(*) AS n_days
FROM {labelled_days_sql()} WHERE n_samples >= 144 GROUP BY ALL"""

EXACT_DAY_PROFILES = f"""
SELECT a.eic, a.day, a.n_samples, target_binary, {", ".join(statistic_columns())}, target_multiclass
FROM {day_statistics_sql(clean_readings_sql("meter_readings", fitted_on="meter_readings"))} a JOIN {labelled_days_sql()} b ON {DAY_JOIN_CONDITION}
WHERE a.n_samples >= 144"""

FLAT_DAYS_PER_CLASS = f"""
SELECT target_binary, count(*) AS n_days, count(*) FILTER ({render_per_channel("{c}_skewness IS NULL", " OR ")}) AS n_skipped
FROM ({EXACT_DAY_PROFILES}) GROUP BY target_binary"""

CLASS_ATTRITION = f"""
SELECT CAST(row_number() OVER (ORDER BY target_binary, target_multiclass) AS INTEGER) AS position,
       target_binary, target_multiclass,
       count(*) FILTER (stage = 'reading') AS n_readings, count(*) FILTER (stage = 'day') AS n_days,
       count(*) FILTER (stage = 'complete') AS n_complete_days,
       count(*) FILTER ({render_per_channel("{c}_skewness IS NOT NULL", " AND ")}) AS n_usable_days
FROM (SELECT 'reading' AS stage, * FROM {labelled_readings_sql()}
      UNION ALL BY NAME SELECT 'day' AS stage, * FROM {labelled_days_sql()}
      UNION ALL BY NAME SELECT 'complete' AS stage, * FROM ({EXACT_DAY_PROFILES}))
GROUP BY target_binary, target_multiclass"""
