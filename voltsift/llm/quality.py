"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses only text features and the other only metadata. In each round, both score all unlabelled documents
and each is refitted with the other's high-confidence pseudo-labels. Confidence is calibrated on held-out true labels,
so a weak view contributes few pseudo-labels. The final score combines the log-odds of both views.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from voltsift.functions.draws import hash_to_uniform
from voltsift.llm.batches import as_matrix
from voltsift.llm.frames import binary_labels, bounded_sample, cast_id_to_long
from voltsift.llm.logistic import LinearModel, SparseMatrix, fit_logistic
from voltsift.operators.joins import broadcast_if_small
from voltsift.session import materialize

VIEWS = ("content", "metadata")

# Character classes whose relative frequencies are used as text features. All other bytes form one more class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *" \n.,!?|#$%&*@",
    *(":;", "'\"`", "()[]{}", "<>=", "/\\", "-_+~^", "\t\r"),
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                n
                for n, members in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
# Smoothing terms added to the byte, word and line counts, so that very short texts do not produce extreme ratios.
_EXTRA_BYTES = 20
_EXTRA_WORDS = 4
_EXTRA_LINES = 2
_N_CONTENT_FEATURES = len(_CHARACTER_CLASSES) + 8
_METADATA_BUCKETS = 1024
_CALIBRATION_FRACTION = 0.25
_CONTENT_RIDGE = 1.0
_METADATA_RIDGE = 10.0
_CALIBRATION_RIDGE = 1.0


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    ``max_training_rows`` caps the sample of labelled documents, a quarter of which is held out for calibration.

    Round n exchanges pseudo-labels for a seeded sample of at most n times ``exchange_rows`` documents on which a
    view reaches ``confidence``. They replace the previous round's pseudo-labels, and each has sample weight
    ``pseudo_weight`` relative to a true label.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    rounds: int = 3
    confidence: float = 0.9
    exchange_rows: int = 5_000
    pseudo_weight: float = 0.1
    max_training_rows: int = 50_000
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A calibrated model per view, the prior log-odds, and the number of pseudo-labels each view produced per round."""

    content: LinearModel
    metadata: LinearModel
    prior: float
    metadata_columns: Sequence[str]
    exchanged: tuple[dict[str, int], ...] = ()

    def score(self, documents: DataFrame) -> Column:
        """Return the probability that each row of ``documents`` is high quality.

        Null text is treated as empty, and null metadata as its own category.
        """
        logits = self.log_odds(
            content_features(), metadata_features(documents, self.metadata_columns)
        )
        return 0.5 + 0.5 * F.tanh(
            (logits["content"] + logits["metadata"] - self.prior) / 2
        )

    def log_odds(self, content: Column, metadata: Column) -> dict[str, Column]:
        """Compute each view's log-odds from its features."""
        terms = {
            "content": F.zip_with(
                content,
                _array_literal(self.content.weights),
                lambda value, weight: value * weight,
            ),
            "metadata": F.transform(
                metadata, lambda bucket: _array_literal(self.metadata.weights)[bucket]
            ),
        }
        return {
            view: F.aggregate(
                terms[view], F.lit(getattr(self, view).bias), lambda acc, x: acc + x
            )
            for view in VIEWS
        }


def content_features() -> Column:
    """Extract features from ``text``: character class frequencies, word and line lengths, and repetition."""

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_text_features(text.as_py() or b"") for text in texts],
            pa.list_(pa.float32()),
        )

    return extract_features(F.col("text").cast("binary"))


def metadata_features(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each metadata column to one feature bucket. Numeric values are first binned by powers of two."""
    schema = documents.select(*columns).schema
    values = [
        (
            F.floor(F.log2(F.col(f.name) + 1.0))
            if isinstance(f.dataType, NumericType)
            else f.name
        )
        for f in schema
    ]
    buckets = [
        F.pmod(F.xxhash64(F.lit(idx), value), F.lit(_METADATA_BUCKETS))
        for idx, value in enumerate(values)
    ]
    return F.array(*buckets).cast("array<int>")


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train on ``documents`` (``doc_id``, ``text``, metadata) and ``labels`` (``doc_id``, ``quality``).

    A document with a null id, or without a label of 0 or 1, is unlabelled. An id with both labels is positive.
    Duplicate rows are all counted. With only one class, every document scores as that class; with no labels, every
    score is 0.5. Other columns are ignored. The texts are read once, and the model does not depend on the
    partitioning.
    """
    metadata = metadata_features(documents, settings.metadata).alias("metadata")
    features_df = documents.select(
        cast_id_to_long(), content_features().alias("content"), metadata
    )
    examples_df = materialize(
        features_df.join(
            broadcast_if_small(binary_labels(labels, "quality")), "doc_id", "left"
        )
    )

    def collect_sample(df: DataFrame, max_rows: int, seed: int) -> pa.Table:
        return bounded_sample(df, ["doc_id", *VIEWS], max_rows, seed).toArrow()

    # Duplicate texts have identical features, so they fall on the same side of the train/calibration split.
    is_calibration = hash_to_uniform(["content"], settings.seed) < _CALIBRATION_FRACTION
    labelled_df = examples_df.filter("label IS NOT NULL").withColumn(
        "calibrates", is_calibration
    )
    labelled_sample = collect_sample(
        labelled_df, settings.max_training_rows, settings.seed
    )
    model = _fit_views(
        labelled_sample, dict.fromkeys(VIEWS, labelled_sample[:0]), settings, ()
    )
    logit_threshold = math.log(settings.confidence / (1 - settings.confidence))
    for round_number in range(1, settings.rounds + 1):
        logits = model.log_odds(F.col("content"), F.col("metadata"))
        predictions = {
            f"by_{view}": F.when(logits[view] >= logit_threshold, 1).when(
                logits[view] <= -logit_threshold, 0
            )
            for view in VIEWS
        }
        confident_df = (
            examples_df.filter("label IS NULL")
            .withColumns(predictions)
            .dropna("all", subset=list(predictions))
        )
        confident_sample = collect_sample(
            confident_df,
            round_number * settings.exchange_rows,
            settings.seed + round_number,
        )
        history = (
            *model.exchanged,
            {view: len(confident_sample[f"by_{view}"].drop_null()) for view in VIEWS},
        )
        pseudo_labelled = {
            view: pa.table(
                {
                    view: confident_sample[view],
                    "label": confident_sample[f"by_{other_view}"],
                }
            ).drop_null()
            for view, other_view in zip(VIEWS, reversed(VIEWS), strict=True)
        }
        model = _fit_views(labelled_sample, pseudo_labelled, settings, history)
    return model


def _extract_text_features(data: bytes) -> np.ndarray:
    words = data.split()
    lines = [line for line in data.splitlines() if line.strip()]
    class_counts = np.bincount(
        _BYTE_TO_CLASS, np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    )
    n_words = len(words) + _EXTRA_WORDS
    n_lines = len(lines) + _EXTRA_LINES
    structure_features = [
        math.log(n_words),
        math.log((len(data) + _EXTRA_BYTES) / n_words),
        math.log(n_words / n_lines),
        sum(map(eq, words, words[1:])) / n_words,
        (len(words) - len(set(words))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.rstrip().endswith((b".", b"!", b"?", b'"')) for line in lines)
        / n_lines,
    ]
    return np.concatenate(
        [np.sqrt(class_counts / (len(data) + _EXTRA_BYTES)), structure_features],
        dtype=np.float32,
    )


def _fit_views(
    labelled: pa.Table,
    pseudo_labelled: dict[str, pa.Table],
    settings: CoTrainingSettings,
    history: tuple,
) -> QualityModel:
    """Fit each view on the true labels and its ``pseudo_labelled`` rows, then calibrate it with Platt scaling."""
    is_calibration = labelled["calibrates"].to_numpy()
    labels = labelled["label"].to_numpy()
    calibration_rows = labelled.filter(is_calibration)
    calibration_labels = labels[is_calibration]
    n_positive = calibration_labels.sum()
    n_negative = len(calibration_labels) - calibration_labels.sum()
    smoothed_labels = np.where(
        calibration_labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    view_models = {}
    for view in VIEWS:
        train_split = (
            labelled.filter(~is_calibration) if n_positive and n_negative else labelled
        )
        tables = [
            table.select([view, "label"])
            for table in (train_split, pseudo_labelled[view])
        ]
        train_rows = pa.concat_tables(tables, promote_options="permissive")
        sample_weights = np.repeat(
            [1.0, settings.pseudo_weight],
            [len(train_split), len(pseudo_labelled[view])],
        )
        model = _fit_view(
            _build_feature_matrix(train_rows, view),
            train_rows["label"].to_numpy(),
            sample_weights,
        )
        if n_positive and n_negative:
            raw_scores = _build_feature_matrix(calibration_rows, view) @ model.weights
            (scale,), shift = fit_logistic(
                (raw_scores - raw_scores.mean())[:, None],
                smoothed_labels,
                _CALIBRATION_RIDGE,
            )
            model = LinearModel(
                scale * model.weights, float(shift - scale * raw_scores.mean())
            )
        view_models[view] = model
    prior_labels = smoothed_labels if n_positive and n_negative else labels
    prior = math.log(
        (prior_labels.sum() + 0.5) / (len(prior_labels) - prior_labels.sum() + 0.5)
    )
    return QualityModel(
        **view_models,
        prior=prior,
        metadata_columns=settings.metadata,
        exchanged=history,
    )


def _build_feature_matrix(rows: pa.Table, view: str) -> np.ndarray | SparseMatrix:
    if view == "content":
        return as_matrix(rows[view], _N_CONTENT_FEATURES).astype(float)
    return SparseMatrix(pa.table({"features": rows[view]}), _METADATA_BUCKETS)


def _fit_view(
    features: np.ndarray | SparseMatrix, labels: np.ndarray, sample_weights: np.ndarray
) -> LinearModel:
    if isinstance(features, SparseMatrix) or not len(labels):
        return fit_logistic(
            features, labels, _METADATA_RIDGE, importance=sample_weights
        )
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 0.01
    weights, bias = fit_logistic(
        (features - mean) / std, labels, _CONTENT_RIDGE, importance=sample_weights
    )
    return LinearModel(weights / std, float(bias - mean @ (weights / std)))


def _array_literal(weights: np.ndarray) -> Column:
    return F.from_json(F.lit(str(weights.tolist())), "array<double>")
