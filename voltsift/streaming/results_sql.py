"""DuckDB queries for the expected output of the streaming jobs once all input has been processed."""

from voltsift.plans.common_sql import (
    CHANNEL_LIST,
    DELIVERED_READINGS,
    VALID_READINGS,
    clean_readings_sql,
    day_statistics_sql,
    render_per_channel,
    utc_date,
)
from voltsift.plans.evaluation_sql import model_scores_sql
from voltsift.plans.ingest_sql import LOSSLESS_DELIVERY

DATED_DELIVERY = f"""
SELECT eic, elektromer, t_utc, {utc_date("t_utc")} AS day, {CHANNEL_LIST} FROM ({LOSSLESS_DELIVERY})"""

DELIVERY_DAY_FEATURES = f"""
SELECT * FROM {day_statistics_sql(clean_readings_sql(DELIVERED_READINGS, fitted_on="meter_readings"))} WHERE n_samples >= 144"""

_TOTALS_TEMPLATE = """
SELECT day, '{c}' AS attribute, count(*) AS n_readings, count(*) - count({c}) AS n_missing,
       min({c}) AS min_value, max({c}) AS max_value
FROM readings GROUP BY day"""

MISSING_PER_DAY = f"""
WITH readings AS (SELECT *, {utc_date("t_utc")} AS day FROM {VALID_READINGS}) {render_per_channel(_TOTALS_TEMPLATE, " UNION ALL ")}"""

POOLED_MODEL_SCORES = f"SELECT task, model, n_scored, accuracy, f1, mcc FROM {model_scores_sql('task, model')}"
