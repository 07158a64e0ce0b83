"""DuckDB reference queries for the profiling jobs."""

from voltsift.plans.common_sql import (
    CHANNEL_LIST,
    render_per_channel,
    labelled_readings_sql,
    shape,
    utc_date,
    nan_to_null,
)

EARLIEST_READINGS = f"""
SELECT CAST(row_number() OVER (ORDER BY t_utc NULLS LAST, eic NULLS LAST, {render_per_channel("{c} NULLS LAST")}) AS INTEGER)
           AS rank,
       eic, t_utc, {CHANNEL_LIST}
FROM meter_readings QUALIFY rank <= 5"""

_UNPIVOTED_VALUES = render_per_channel(
    "SELECT *, '{c}' AS attribute, " + nan_to_null("{c}") + " AS x FROM readings",
    " UNION ALL ",
)
_STDDEV = (
    "CASE WHEN count(x) > 1 THEN sqrt(sum(pow(x - centre, 2)) / (count(x) - 1)) END"
)
_SKEWNESS, _KURTOSIS = shape("x", "centre")

VALID_VALUE_STATISTICS = f"""
WITH readings AS (FROM meter_readings)
SELECT attribute, count(x) AS n_valid, avg(x) AS mean, {_STDDEV} AS stddev, min(x) AS min_value,
       quantile_disc(x, 0.25) AS p25, quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.75) AS p75,
       max(x) AS max_value, {_SKEWNESS} AS skewness, {_KURTOSIS} AS kurtosis
FROM (SELECT *, avg(x) OVER (PARTITION BY attribute) AS centre FROM ({_UNPIVOTED_VALUES}))
GROUP BY attribute"""

CHANNEL_STATISTICS_PER_CLASS = f"""
WITH readings AS {labelled_readings_sql()}
SELECT target_binary, target_multiclass, attribute, count(*) - count(x) AS n_missing, count(x) AS n_valid,
       avg(x) AS mean, {_STDDEV} AS stddev, min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, avg(x) OVER (PARTITION BY target_binary, target_multiclass, attribute) AS centre FROM ({_UNPIVOTED_VALUES}))
GROUP BY target_binary, target_multiclass, attribute"""

METER_QUALITY = f"""
SELECT eic, count(*) AS n_readings, min(t_utc) AS min_time, max(t_utc) AS max_time,
       count(*) FILTER (place = 1) AS n_days, count(*) FILTER (place = 144) AS n_complete_days,
       {render_per_channel("count(*) FILTER ({c} IS NULL OR isnan({c})) AS {c}_missing")}
FROM (SELECT *, row_number() OVER (PARTITION BY eic, {utc_date("t_utc")}) AS place FROM meter_readings)
GROUP BY eic"""

DAY_COMPLETENESS = f"""
SELECT *, n_samples >= 144 AS is_complete, n_samples >= 144 AND n_slots < 144 AS hides_gaps
FROM (SELECT eic, {utc_date("t_utc")} AS day, count(*) AS n_samples,
             CAST(count(DISTINCT time_bucket(INTERVAL 10 MINUTE, t_utc AT TIME ZONE 'UTC')) AS INTEGER) AS n_slots
      FROM meter_readings GROUP BY ALL)"""
