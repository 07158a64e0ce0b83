"""DuckDB reference queries for the cleaning jobs that use exact quantiles."""

from voltsift.plans.common_sql import (
    DELIVERED_READINGS,
    VALID_READINGS,
    clean_readings_sql,
    clip_outliers_sql,
    impute_medians_sql,
    render_per_channel,
    labelled_readings_sql,
    limits_sql,
)

_FENCES_TEMPLATE = "SELECT '{c}' AS attribute, {c}_q1 AS q1, {c}_q3 AS q3, {c}_lower AS lower, {c}_upper AS upper FROM limits"

EXACT_FENCES = f"WITH limits AS {limits_sql('meter_readings')} {render_per_channel(_FENCES_TEMPLATE, ' UNION ALL ')}"

CLIPPED_READINGS = (
    f"SELECT * FROM {clip_outliers_sql('meter_readings', fitted_on='meter_readings')}"
)

MEDIAN_FILLED_READINGS = (
    f"SELECT * FROM {impute_medians_sql(VALID_READINGS, fitted_on=VALID_READINGS)}"
)

CLEANED_WITH_NAN_AS_MISSING = (
    f"SELECT * FROM {clean_readings_sql(VALID_READINGS, fitted_on=VALID_READINGS)}"
)

CLEANED_DELIVERY = f"SELECT * FROM {clean_readings_sql(DELIVERED_READINGS, fitted_on='meter_readings')}"

_OUTCOMES_TEMPLATE = """
SELECT '{c}' AS attribute, target_binary, count(*) FILTER ({c} IS NULL) AS n_null,
       count(*) FILTER (isnan({c})) AS n_nan, count(*) FILTER ({c} < {c}_lower) AS n_below,
       count(*) FILTER ({c} > {c}_upper AND NOT isnan({c})) AS n_above,
       count(*) FILTER ({c} BETWEEN {c}_lower AND {c}_upper) AS n_kept
FROM readings GROUP BY target_binary"""

CLEANING_OUTCOMES = f"""
WITH readings AS (FROM {labelled_readings_sql()}, {limits_sql("meter_readings")}) {render_per_channel(_OUTCOMES_TEMPLATE, " UNION ALL ")}"""
