"""DuckDB reference queries for the evaluation jobs."""

_VALID_PREDICTIONS = (
    "(FROM scored_days WHERE true_label IS NOT NULL AND prediction IS NOT NULL)"
)
_MODEL_KEY = "run_id, task, model"


def class_scores_sql(by: str) -> str:
    return f"""(
        SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
        FROM (SELECT {by}, class_label, count(*) FILTER (true_label = class_label) AS n_true,
                     count(*) FILTER (prediction = class_label) AS n_predicted,
                     count(*) FILTER (true_label = prediction) AS n_correct,
                     coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision,
                     coalesce(n_correct / nullif(n_true, 0), 0) AS recall
              FROM (SELECT *, unnest(list_distinct([true_label, prediction])) AS class_label FROM {_VALID_PREDICTIONS})
              GROUP BY {by}, class_label))"""


def model_scores_sql(by: str) -> str:
    return f"""(
        SELECT {by}, CAST(s AS BIGINT) AS n_scored, CAST(c AS BIGINT) AS n_correct, c / s AS accuracy,
               precisions / s AS precision, recalls / s AS recall, f1s / s AS f1,
               coalesce((c * s - pt) / nullif(sqrt((s * s - pp) * (s * s - tt)), 0), 0) AS mcc
        FROM (SELECT {by}, sum(n_true) AS s, sum(n_correct) AS c, sum(n_predicted * n_true) AS pt,
                     sum(n_predicted * n_predicted) AS pp, sum(n_true * n_true) AS tt,
                     sum(precision * n_true) AS precisions, sum(recall * n_true) AS recalls, sum(f1 * n_true) AS f1s
              FROM {class_scores_sql(by)} GROUP BY {by}))"""


CONFUSION_CELLS = f"SELECT {_MODEL_KEY}, true_label, prediction, count(*) AS n FROM {_VALID_PREDICTIONS} GROUP BY ALL"

CLASS_SCORES = f"SELECT * FROM {class_scores_sql(_MODEL_KEY)}"

WEIGHTED_SCORES = f"SELECT {_MODEL_KEY}, n_scored, accuracy, precision, recall, f1 FROM {model_scores_sql(_MODEL_KEY)}"

MATTHEWS_CORRELATIONS = (
    f"SELECT {_MODEL_KEY}, n_scored, n_correct, mcc FROM {model_scores_sql(_MODEL_KEY)}"
)

MODEL_RANKS = f"""
SELECT {_MODEL_KEY}, f1, mcc,
       CAST(row_number() OVER (PARTITION BY run_id, task ORDER BY round(f1, 9) DESC, round(mcc, 9) DESC, model)
            AS INTEGER) AS rank
FROM {model_scores_sql(_MODEL_KEY)}"""

BEST_MODEL_CONFUSION = f"""
SELECT * FROM ({CONFUSION_CELLS}) SEMI JOIN (FROM ({MODEL_RANKS}) WHERE rank = 1) USING ({_MODEL_KEY})"""

ACCURACY_PER_METER = f"""
SELECT task, model, eic, count(*) AS n_scored, count(*) FILTER (true_label = prediction) AS n_correct,
       n_correct / n_scored AS accuracy
FROM {_VALID_PREDICTIONS} GROUP BY task, model, eic"""
