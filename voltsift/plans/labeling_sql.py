"""DuckDB reference queries for the labelling jobs."""

from voltsift.plans.common_sql import (
    CHANNEL_LIST,
    FAULT_JOIN_CONDITION,
    NUMBERED_READINGS,
    labelled_readings_sql,
    utc_date,
)

TIME_BOUNDS = (
    "SELECT min(t_utc) AS min_time, max(t_utc) AS max_time FROM meter_readings"
)

_COMPLETE_REPORTS = (
    "(SELECT * FROM fault_log WHERE eic IS NOT NULL AND fault_type IS NOT NULL)"
)
_END_OF_DAY = f"CAST({utc_date('fault_end')} + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'"

FAULT_INTERVALS = f"""
SELECT eic,
       coalesce(fault_start, (SELECT min(t_utc) FROM meter_readings)) AS start_time,
       coalesce({_END_OF_DAY}, (SELECT max(t_utc) + INTERVAL 1 SECOND FROM meter_readings)) AS end_time,
       fault_type
FROM {_COMPLETE_REPORTS}"""

COMBINATION_PERIODS = f"""
WITH spans AS (
    SELECT eic, fault_type, coalesce(fault_start, '-infinity') AS since, coalesce({_END_OF_DAY}, 'infinity') AS until
    FROM {_COMPLETE_REPORTS}
), states AS (
    SELECT c.eic, time, list_sort(list_distinct(list(fault_type))) AS fault_types
    FROM (SELECT DISTINCT eic, unnest([since, until]) AS time FROM spans) c
    LEFT JOIN spans s ON s.eic = c.eic AND since <= time AND time < until
    GROUP BY ALL
), changes AS (
    FROM states QUALIFY fault_types IS DISTINCT FROM lag(fault_types) OVER (PARTITION BY eic ORDER BY time)
)
SELECT eic, nullif(time, '-infinity') AS start_time,
       nullif(lead(time) OVER (PARTITION BY eic ORDER BY time), 'infinity') AS end_time, fault_types
FROM changes QUALIFY len(fault_types) > 0"""

READINGS_WITH_INTERVALS = f"""
SELECT r.eic, t_utc, {CHANNEL_LIST}, start_time, end_time, fault_type
FROM meter_readings r LEFT JOIN ({FAULT_INTERVALS}) i ON r.eic = i.eic AND start_time <= t_utc AND t_utc < end_time"""

LABELLED_READINGS = f"SELECT * FROM {labelled_readings_sql()}"

READINGS_PER_CLASS = f"""
SELECT target_binary, target_multiclass, count(*) AS n_readings FROM {labelled_readings_sql()} GROUP BY ALL"""

REPORT_DEFECTS = f"""
SELECT *, CASE WHEN eic IS NULL THEN 'no_meter'
               WHEN fault_type IS NULL THEN 'no_type'
               WHEN {utc_date("fault_start")} > {utc_date("fault_end")} THEN 'inverted'
               WHEN NOT EXISTS (FROM meter_readings r WHERE r.eic = f.eic) THEN 'unknown_meter'
               WHEN NOT EXISTS (FROM fault_catalog c WHERE c.fault_type = f.fault_type) THEN 'unknown_type'
               ELSE 'ok' END AS status
FROM (SELECT eic, fault_start, fault_end, fault_type, count(*) AS n_reports FROM fault_log GROUP BY ALL) f"""

REPORT_COVERAGE = f"""
SELECT f.eic, fault_start, fault_end, fault_type, count(reading) AS n_readings, count(DISTINCT day) AS n_days,
       min(t_utc) AS first_reading, max(t_utc) AS last_reading
FROM (SELECT DISTINCT eic, fault_start, fault_end, fault_type FROM {_COMPLETE_REPORTS}) f
LEFT JOIN {NUMBERED_READINGS} r ON {FAULT_JOIN_CONDITION}
GROUP BY ALL"""

FAULT_TYPE_TOTALS = f"""
WITH reports AS {_COMPLETE_REPORTS},
covered AS (SELECT DISTINCT fault_type, reading, r.eic, day FROM reports f JOIN {NUMBERED_READINGS} r ON {FAULT_JOIN_CONDITION}),
codes AS (SELECT fault_type FROM reports UNION SELECT fault_type FROM fault_catalog WHERE fault_type IS NOT NULL)
SELECT fault_type,
       (SELECT min(description) FROM fault_catalog x WHERE x.fault_type = codes.fault_type) AS description,
       (SELECT count(*) FROM reports x WHERE x.fault_type = codes.fault_type) AS n_reports,
       (SELECT count(*) FROM covered x WHERE x.fault_type = codes.fault_type) AS n_readings,
       (SELECT count(DISTINCT (eic, day)) FROM covered x WHERE x.fault_type = codes.fault_type) AS n_days,
       (SELECT count(DISTINCT eic) FROM covered x WHERE x.fault_type = codes.fault_type) AS n_meters
FROM codes"""
