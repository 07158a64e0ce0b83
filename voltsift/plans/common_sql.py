"""Shared SQL fragments for the DuckDB reference queries.

They implement the definitions as directly as possible, with plain range joins and full sorts, so they share no
optimizations with the Spark code. Each table must be registered as a view with the same name.
"""

from __future__ import annotations

from voltsift.schema import CHANNELS


def render_per_channel(template: str, separator: str = ", ") -> str:
    """Render ``template`` for each channel, substituting the channel name for ``{c}``, and join the results."""
    return separator.join(template.format(c=channel) for channel in CHANNELS)


def utc_date(timestamp: str) -> str:
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def nan_to_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def limits_sql(readings: str) -> str:
    """One row with each channel's exact quartiles and fences."""
    return f"""(
        SELECT *, {render_per_channel("{c}_q1 - 1.5 * ({c}_q3 - {c}_q1) AS {c}_lower")},
                  {render_per_channel("{c}_q3 + 1.5 * ({c}_q3 - {c}_q1) AS {c}_upper")}
        FROM (SELECT {render_per_channel("quantile_disc(" + nan_to_null("{c}") + ", 0.25) AS {c}_q1")},
                     {render_per_channel("quantile_disc(" + nan_to_null("{c}") + ", 0.75) AS {c}_q3")}
              FROM {readings}))"""


def clip_outliers_sql(readings: str, fitted_on: str) -> str:
    clip_template = "CASE WHEN {c} < {c}_lower THEN {c}_lower WHEN {c} > {c}_upper THEN {c}_upper ELSE {c} END AS {c}"
    return f"(SELECT eic, t_utc, {render_per_channel(clip_template)} FROM {readings}, {limits_sql(fitted_on)})"


def impute_medians_sql(readings: str, fitted_on: str) -> str:
    medians = f"(SELECT {render_per_channel('quantile_disc({c}, 0.5) AS {c}_median')} FROM {fitted_on})"
    return f"(SELECT eic, t_utc, {render_per_channel('coalesce({c}, {c}_median) AS {c}')} FROM {readings}, {medians})"


def clean_readings_sql(readings: str, fitted_on: str) -> str:
    return impute_medians_sql(
        clip_outliers_sql(readings, fitted_on), clip_outliers_sql(fitted_on, fitted_on)
    )


def shape(value: str, mean: str) -> tuple[str, str]:
    """Build population skewness and excess kurtosis expressions from central moments about a precomputed mean."""
    m2, m3, m4 = (f"avg(pow({value} - {mean}, {power}))" for power in (2, 3, 4))
    has_variance = f"min({value}) <> max({value})"
    return (
        f"CASE WHEN {has_variance} THEN {m3} / pow({m2}, 1.5) END",
        f"CASE WHEN {has_variance} THEN {m4} / pow({m2}, 2) - 3 END",
    )


def day_statistics_sql(readings: str) -> str:
    skewness, kurtosis = shape("{c}", "{c}_mean")
    stats_template = "avg({c}) AS {c}_avg, max({c}) AS {c}_max, min({c}) AS {c}_min, "
    stats_template += f"{skewness} AS {{c}}_skewness, {kurtosis} AS {{c}}_kurtosis"
    return f"""(
        SELECT eic, day, count(*) AS n_samples, {render_per_channel(stats_template)}
        FROM (SELECT *, {render_per_channel("avg({c}) OVER (PARTITION BY eic, day) AS {c}_mean")}
              FROM (SELECT *, {utc_date("t_utc")} AS day FROM {readings}))
        GROUP BY eic, day)"""


def labelled_readings_sql(reports: str = "fault_log") -> str:
    return f"""(
        SELECT *, {TARGETS_FROM_CODES}
        FROM (SELECT r.eic, r.t_utc, {CHANNEL_LIST}, {FAULT_TYPES_AGGREGATE}
              FROM {NUMBERED_READINGS} r LEFT JOIN {reports} f ON {FAULT_JOIN_CONDITION}
              GROUP BY r.reading, r.eic, r.t_utc, {CHANNEL_LIST}))"""


def labelled_days_sql(reports: str = "fault_log") -> str:
    return f"""(
        SELECT *, {TARGETS_FROM_CODES}
        FROM (SELECT r.eic, r.day, count(DISTINCT r.reading) AS n_samples, {FAULT_TYPES_AGGREGATE}
              FROM {NUMBERED_READINGS} r LEFT JOIN {reports} f ON {FAULT_JOIN_CONDITION}
              GROUP BY r.eic, r.day))"""


CHANNEL_LIST = render_per_channel("{c}")
DAY_JOIN_CONDITION = (
    "a.eic IS NOT DISTINCT FROM b.eic AND a.day IS NOT DISTINCT FROM b.day"
)

NUMBERED_READINGS = f"(SELECT row_number() OVER () AS reading, {utc_date('t_utc')} AS day, * FROM meter_readings)"
VALID_CHANNELS = render_per_channel(nan_to_null("{c}") + " AS {c}")
VALID_READINGS = f"(SELECT eic, t_utc, {VALID_CHANNELS} FROM meter_readings)"
MICROSECOND_TIME = "make_timestamp(t_utc // 1000) AT TIME ZONE 'UTC'"
DELIVERED_READINGS = (
    f"(SELECT eic, {MICROSECOND_TIME} AS t_utc, {CHANNEL_LIST} FROM raw_readings)"
)

# Range join condition: reading r falls within the interval of fault report f for the same metering point.
FAULT_JOIN_CONDITION = f"""f.eic = r.eic AND f.fault_type IS NOT NULL AND r.t_utc IS NOT NULL
    AND (f.fault_start IS NULL OR r.t_utc >= f.fault_start)
    AND (f.fault_end IS NULL OR r.day <= {utc_date("f.fault_end")})"""
FAULT_TYPES_AGGREGATE = "list_sort(list_distinct(list(f.fault_type))) AS fault_types"
TARGETS_FROM_CODES = """CAST(len(fault_types) > 0 AS INTEGER) AS target_binary,
    CASE WHEN len(fault_types) > 0 THEN array_to_string(fault_types, '+') ELSE '0' END AS target_multiclass"""
