"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

The method follows Wang and Manning (2012). The ratios come from all labelled texts, counted on the executors, with
each cluster of near-duplicates counted once. All discriminative n-grams become features, and their weights are fitted
by logistic regression on a bounded sample. Scoring is a single pass over the full texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.llm.components import connected_components
from voltsift.llm.frames import (
    binary_labels,
    bounded_sample,
    compute_histogram,
    cast_id_to_long,
    sanitize_text,
)
from voltsift.llm.logistic import LinearModel, fit_logistic, sigmoid
from voltsift.llm.simhash import fingerprint, build_fingerprint_edges
from voltsift.operators.joins import materialize_lookup, broadcast_if_small
from voltsift.session import materialize

_CHARACTER_BATCH_SIZE = _SLOTS_AT_ONCE = 2**15
_SAMPLE_PARTITIONS = 32
_TEXT_BATCH_SIZE = 64
_PAGE_SIZE = 2**16
_RUN_COLUMNS = {
    "strengths": "double",
    "pages": "int",
    "lengths": "int",
    "places": "short",
}
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# In a text of the reference length (in characters), one occurrence gives an n-gram a saturated term frequency of 0.5.
# The count needed to reach 0.5 grows with the text length raised to _LENGTH_POWER.
_REFERENCE_LENGTH, _LENGTH_POWER = 700, 0.75
_PRIOR_DOCUMENTS = 1.0


@dataclass(frozen=True)
class ToxicitySettings:
    """``min_evidence`` is the G statistic threshold for feature selection. ``hash_bits`` caps the number of features.

    ``max_training_rows`` caps the sample of labelled texts used to fit the weights.
    """

    shortest: int = 3
    longest: int = 8
    hash_bits: int = 22
    min_evidence: float = 12.0
    max_training_rows: int = 20_000
    ridge: float = 1.0
    lasso: float = 0.1
    seed: int = 42


def hash_ngrams(text: str, settings: ToxicitySettings) -> Iterator[np.ndarray]:
    """Yield a text's n-gram hashes in chunks, after lowercasing it and replacing ASCII punctuation with spaces."""
    normalized = f" {text.lower()} ".encode().translate(_SEPARATORS_TO_SPACE).decode()
    for start in range(0, len(normalized), _CHARACTER_BATCH_SIZE):
        chunk = normalized[start : start + _CHARACTER_BATCH_SIZE + settings.longest - 1]
        characters = (
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32) * _HASH_MULTIPLIER
        )
        characters ^= characters >> 15
        hashes_by_length = [characters * _HASH_MULTIPLIER]
        for offset in range(1, settings.longest):
            hashes_by_length.append(
                (hashes_by_length[-1][:-1] + characters[offset:]) * _HASH_MULTIPLIER
            )
        chunk_hashes = [
            hashes[:_CHARACTER_BATCH_SIZE]
            for hashes in hashes_by_length[settings.shortest - 1 :]
        ]
        yield np.concatenate(chunk_hashes) >> (32 - settings.hash_bits)


class ScaledNgrams:
    """The selected n-grams, as ascending hash slots, and their log-count ratios."""

    def __init__(
        self, settings: ToxicitySettings, slots: np.ndarray, ratios: np.ndarray
    ) -> None:
        self.settings = settings
        self.slots = slots
        self.ratios = ratios
        self._is_chosen = np.zeros(2**settings.hash_bits, bool)
        self._is_chosen[slots] = True

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's sparse feature vector as indices and values."""
        features, term_freqs = self._strengths(text)
        return features, self.ratios[features] * term_freqs

    def runs(self, text: str) -> tuple[np.ndarray, ...]:
        """Run-length encode a text's features by term frequency and page, using about two bytes per feature.

        Returns each run's saturated term frequency, page and length, and each feature's offset within its page.
        """
        features, term_freqs = self._strengths(text)
        order = np.argsort(term_freqs, kind="stable")
        term_freqs, (pages, page_offsets) = term_freqs[order], np.divmod(
            features[order], _PAGE_SIZE
        )
        starts = np.flatnonzero(
            (np.diff(term_freqs, prepend=-1) != 0) | (np.diff(pages, prepend=-1) != 0)
        )
        lengths = np.diff(starts, append=len(order)).astype(np.int32)
        return (
            term_freqs[starts],
            pages[starts],
            lengths,
            page_offsets.astype(np.uint16).view(np.int16),
        )

    def _strengths(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and saturated term frequencies. Longer texts saturate more slowly."""
        matched = np.concatenate(
            [
                slots[self._is_chosen.take(slots)]
                for slots in hash_ngrams(text, self.settings)
            ]
        )
        slots, counts = np.unique(matched, return_counts=True)
        features = np.searchsorted(self.slots, slots).astype(np.int32)
        return features, counts / (
            counts + (len(text) / _REFERENCE_LENGTH) ** _LENGTH_POWER
        )


class RunMatrix:
    """A sparse feature matrix over a table of :meth:`ScaledNgrams.runs`, supporting left and right vector products.

    It uses the table's buffers without copying, and decodes the features one small batch of texts at a time.
    """

    __array_ufunc__ = None

    def __init__(self, table: pa.Table, ratios: np.ndarray) -> None:
        self.shape = (len(table), len(ratios))
        self._ratios = ratios
        self._blocks = []
        row_offset = 0
        for batch in table.to_batches(_TEXT_BATCH_SIZE):
            row_ids = row_offset + np.repeat(
                np.arange(len(batch)), batch["lengths"].value_lengths().to_numpy()
            )
            self._blocks.append(
                (row_ids, *[batch[name].flatten().to_numpy() for name in _RUN_COLUMNS])
            )
            row_offset += len(batch)

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        scaled = self._ratios * vector
        sums = np.zeros(self.shape[0])
        for row_ids, term_freqs, lengths, features in self._runs():
            np.add.at(
                sums,
                row_ids,
                term_freqs
                * np.add.reduceat(scaled.take(features), np.cumsum(lengths) - lengths),
            )
        return sums

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.shape[1])
        for row_ids, term_freqs, lengths, features in self._runs():
            np.add.at(sums, features, np.repeat(term_freqs * vector[row_ids], lengths))
        return self._ratios * sums

    def _runs(self) -> Iterator[tuple[np.ndarray, ...]]:
        for row_ids, term_freqs, pages, lengths, page_offsets in self._blocks:
            features = np.repeat(pages.astype(np.intp) * _PAGE_SIZE, lengths)
            features += page_offsets.view(np.uint16)
            yield row_ids, term_freqs, lengths, features


@dataclass(frozen=True)
class ToxicityModel:
    ngrams: ScaledNgrams
    linear: LinearModel

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored by the bias alone."""
        ngrams, (weights, bias) = self.ngrams, self.linear

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            vectors = (ngrams.of(text.as_py()) for text in texts)
            return pa.array(
                sigmoid(
                    np.array(
                        [values @ weights[features] for features, values in vectors]
                    )
                    + bias
                )
            )

        return toxicity(sanitize_text(column))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the ``documents`` (``doc_id``, ``text``) that have a match in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels other than 0 and 1 are ignored, and an id with both labels is toxic. Each SimHash cluster of
    exact and near-duplicates is reduced to one row per label, with the smallest id, so that large clusters do not
    dominate. With a single class, every text scores as that class; with no labels or documents, every text scores 0.5.
    Other columns are ignored. The model does not depend on the partitioning.
    """
    texts = documents.select(
        cast_id_to_long(), F.xxhash64("text").alias("content"), "text"
    )
    examples = _deduplicate_labelled(
        texts.join(broadcast_if_small(binary_labels(labels, "toxic")), "doc_id")
    )
    sample = bounded_sample(
        examples, ["content", "label"], settings.max_training_rows, settings.seed
    )

    def join_texts(lookup: DataFrame) -> DataFrame:
        return texts.join(lookup, ["doc_id", "content"]).select(
            "content", "label", sanitize_text()
        )

    corpus = join_texts(broadcast_if_small(examples.filter("repeats = 1")))
    duplicates = examples.filter("repeats > 1")
    if not duplicates.isEmpty():
        corpus = corpus.union(join_texts(broadcast_if_small(duplicates)).distinct())
    ngrams = _select_ngrams(*_count_ngrams(corpus, settings), settings)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = map(
                pa.array,
                zip(
                    *[ngrams.runs(text.as_py()) for text in batch["text"]], strict=True
                ),
            )
            yield pa.record_batch(
                [batch["content"], batch["label"], *runs],
                ["content", "label", *_RUN_COLUMNS],
            )

    run_schema = ", ".join(
        f"{name} array<{element_type}>" for name, element_type in _RUN_COLUMNS.items()
    )
    vectors = join_texts(materialize_lookup(sample)).mapInArrow(
        vectorize, f"content long, label int, {run_schema}"
    )
    deduplicated = vectors.repartition(_SAMPLE_PARTITIONS, "content").dropDuplicates(
        ["content", "label"]
    )
    training = deduplicated.sortWithinPartitions("content", "label").toArrow()
    matrix = RunMatrix(training, ngrams.ratios)
    targets = training["label"].to_numpy()
    return ToxicityModel(
        ngrams, fit_logistic(matrix, targets, settings.ridge, settings.lasso)
    )


def _deduplicate_labelled(labelled: DataFrame) -> DataFrame:
    """Return the first row's ``doc_id``, ``content`` and ``repeats`` per near-duplicate cluster and ``label``."""
    rows = materialize(
        labelled.withColumn("fingerprint", fingerprint(F.col("text"))).drop("text")
    )
    n_rows = rows.count()
    fingerprints = materialize(rows.select("fingerprint").distinct(), n_rows)
    components = connected_components(
        build_fingerprint_edges(fingerprints), n_rows
    ).toDF("fingerprint", "root")
    clustered = (
        rows.groupBy(rows.columns)
        .count()
        .join(broadcast_if_small(components), "fingerprint", "left")
    )
    groups = clustered.groupBy(F.coalesce("root", "fingerprint"), "label")
    first_rows = groups.agg(
        F.min(F.struct("doc_id", "content", F.col("count").alias("repeats"))).alias(
            "first"
        )
    )
    return materialize(first_rows.select("label", "first.*"), n_rows)


def _count_ngrams(
    labelled: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash slot's document frequency per class, and the number of documents per class."""
    n_slots = 2**settings.hash_bits

    def iter_histogram_entries(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, int]]:
        labels = batch["label"].to_numpy()
        for text, label in zip(batch["text"], labels.tolist(), strict=True):
            unique_slots = np.empty(0, np.uint32)
            for slots in hash_ngrams(text.as_py(), settings):
                unique_slots = np.unique(
                    np.concatenate([unique_slots, slots]), return_counts=True
                )[0]
            yield unique_slots + label * n_slots, 1
        yield 2 * n_slots + labels, 1

    counts = compute_histogram(labelled, 2 * n_slots + 2, iter_histogram_entries)
    return counts[:-2].reshape(2, n_slots), counts[-2:]


def _select_ngrams(
    counts: np.ndarray, class_sizes: np.ndarray, settings: ToxicitySettings
) -> ScaledNgrams:
    """Select class-dependent hash slots with a G-test and compute their smoothed log-count ratios."""
    if not class_sizes.all():
        return ScaledNgrams(settings, np.empty(0, np.uint32), np.empty(0))
    class_priors = (class_sizes / class_sizes.sum())[:, None]
    g_statistics = np.zeros(counts.shape[1], np.float32)
    for start in range(0, len(g_statistics), _SLOTS_AT_ONCE):
        candidates = start + np.flatnonzero(
            counts[:, start : start + _SLOTS_AT_ONCE].sum(axis=0) > 1
        )
        doc_freqs = counts.take(candidates, axis=1)
        for observed in (doc_freqs, class_sizes[:, None] - doc_freqs):
            expected = class_priors * np.maximum(observed.sum(axis=0), 1)
            g_statistics[candidates] += 2 * np.sum(
                observed * np.log(np.maximum(observed, 1) / expected), axis=0
            )
    selected = np.flatnonzero(g_statistics >= settings.min_evidence)
    log_clean, log_toxic = np.log(counts[:, selected] / class_priors + _PRIOR_DOCUMENTS)
    return ScaledNgrams(settings, selected.astype(np.uint32), log_toxic - log_clean)
