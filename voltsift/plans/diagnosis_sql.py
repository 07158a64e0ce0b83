"""DuckDB reference query for the drift report."""

from voltsift.plans.common_sql import render_per_channel, limits_sql

_DRIFT_TEMPLATE = """
SELECT '{c}' AS attribute, count(*) FILTER (NOT is_new) AS n_stored, count(*) FILTER (is_new) AS n_new,
       max(abs(stored_share - new_share)) AS ks_distance,
       avg(CAST(x < {c}_lower OR x > {c}_upper AS INTEGER)) FILTER (NOT is_new) AS stored_outside,
       avg(CAST(x < {c}_lower OR x > {c}_upper AS INTEGER)) FILTER (is_new) AS new_outside
FROM limits, (
    SELECT *, count(*) FILTER (NOT is_new) OVER (ORDER BY x) / count(*) FILTER (NOT is_new) OVER () AS stored_share,
              count(*) FILTER (is_new) OVER (ORDER BY x) / count(*) FILTER (is_new) OVER () AS new_share
    FROM (SELECT {c} AS x, false AS is_new FROM meter_readings UNION ALL SELECT {c}, true FROM raw_readings)
    WHERE NOT isnan(x))"""

CHANNEL_DRIFT = f"WITH limits AS {limits_sql('meter_readings')} {render_per_channel(_DRIFT_TEMPLATE, ' UNION ALL ')}"
