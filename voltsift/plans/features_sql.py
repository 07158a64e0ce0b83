"""DuckDB reference queries for the deterministic feature jobs."""

from voltsift.schema import statistic_columns

_FEATURES = ["n_samples", *statistic_columns()]

FEATURE_VECTORS = f"""
SELECT eic, day, target_binary, target_multiclass, CAST([{", ".join(_FEATURES)}] AS DOUBLE[]) AS features
FROM day_archive WHERE {" AND ".join(f"NOT isnan({name})" for name in _FEATURES)}"""

_FEATURE_PAIRS = f"""(
    WITH cells AS (
        SELECT eic, day, unnest({_FEATURES}) AS name, generate_subscripts(features, 1) AS place, unnest(features) AS x
        FROM ({FEATURE_VECTORS})
    )
    SELECT a.name AS attribute_1, b.name AS attribute_2, a.place < b.place AS in_order,
           CASE WHEN a.name = b.name THEN 1
                WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (eic, day)
    GROUP BY a.name, b.name, a.place, b.place)"""

FEATURE_CORRELATIONS = (
    f"SELECT attribute_1, attribute_2, correlation FROM {_FEATURE_PAIRS}"
)

STRONGEST_CORRELATIONS = f"""
SELECT attribute_1, attribute_2, correlation, abs(correlation) AS abs_correlation,
       CAST(row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, attribute_1, attribute_2)
            AS INTEGER) AS rank
FROM {_FEATURE_PAIRS} WHERE in_order QUALIFY rank <= 20"""

_CLASSES_CTE = """classes AS (
    SELECT target_multiclass, CAST(row_number() OVER (ORDER BY count(*) DESC, target_multiclass) - 1 AS INTEGER) AS i
    FROM day_archive GROUP BY target_multiclass)"""

DAY_CLASS_INDICES = f"""
WITH {_CLASSES_CTE}
SELECT eic, day, target_multiclass, i AS target_multiclass_index
FROM day_archive JOIN classes USING (target_multiclass)"""

SCORED_LABEL_INDICES = f"""
WITH {_CLASSES_CTE}
SELECT true_label, CAST(coalesce(i, (SELECT count(*) FROM classes)) AS INTEGER) AS label_index,
       i IS NOT NULL AS is_known, n_rows
FROM (SELECT true_label, count(*) AS n_rows FROM scored_days WHERE task = 'multiclass' GROUP BY true_label)
LEFT JOIN classes ON true_label = target_multiclass"""
