"""DuckDB reference queries for the ingest jobs."""

from voltsift.plans.common_sql import CHANNEL_LIST, MICROSECOND_TIME

READINGS_WITHOUT_DEVICE = f"SELECT eic, t_utc, {CHANNEL_LIST} FROM meter_readings"

TRUNCATED_DELIVERY = f"""
SELECT eic, elektromer, {MICROSECOND_TIME} AS t_utc, CAST(t_utc % 1000 AS INTEGER) AS lost_nanos, {CHANNEL_LIST}
FROM raw_readings"""

LOSSLESS_DELIVERY = f"""
SELECT eic, elektromer, {MICROSECOND_TIME} AS t_utc, {CHANNEL_LIST}
FROM (SELECT * FROM raw_readings WHERE t_utc IS NULL OR t_utc % 1000 = 0)"""

DELIVERY_RECEIPT = """
SELECT *, max(n_lossy) OVER () = 0 AS admitted, CASE WHEN admitted THEN n_rows ELSE 0 END AS n_published
FROM (SELECT eic, elektromer, count(*) AS n_rows, count(*) FILTER (t_utc % 1000 <> 0) AS n_lossy,
             min(t_utc) FILTER (t_utc % 1000 <> 0) AS first_lossy_nanos,
             max(t_utc) FILTER (t_utc % 1000 <> 0) AS last_lossy_nanos
      FROM raw_readings GROUP BY eic, elektromer)"""

_TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?'"
_TIMESTAMP_FORMATS = "['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']"

TYPED_FAULT_SHEET = rf"""
WITH cells AS (
    SELECT CASE WHEN trim(a, ' ') <> '' THEN a END AS eic,
           nullif(trim(b, ' '), '') AS b, nullif(trim(c, ' '), '') AS c, nullif(trim(d, ' '), '') AS d
    FROM fault_sheet AS sheet(a, b, c, d)
), typed AS (
    SELECT *,
           CASE WHEN b SIMILAR TO {_TIMESTAMP_PATTERN} THEN try_strptime(replace(b, 'T', ' '), {_TIMESTAMP_FORMATS}) END AS from_time,
           CASE WHEN c SIMILAR TO {_TIMESTAMP_PATTERN} THEN try_strptime(replace(c, 'T', ' '), {_TIMESTAMP_FORMATS}) END AS until_time,
           CASE WHEN d SIMILAR TO '[+-]?\d+(\.\d+)?' THEN TRY_CAST(split_part(d, '.', 1) AS BIGINT) END AS fault_type
    FROM cells
)
SELECT eic, from_time AT TIME ZONE 'UTC' AS fault_start, until_time AT TIME ZONE 'UTC' AS fault_end, fault_type,
       CASE WHEN eic IS NULL OR d IS NULL THEN 'incomplete'
            WHEN fault_type IS NULL THEN 'unreadable'
            WHEN b IS NOT NULL AND from_time IS NULL OR c IS NOT NULL AND until_time IS NULL THEN 'unreadable'
            ELSE 'ok' END AS status
FROM typed"""
