"""Training and scoring of day classifiers with MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.operators.classes import LabelIndex
from voltsift.operators.features import assemble_features, has_missing_features
from voltsift.operators.sampling import SEED
from voltsift.schema import DAY_KEY
from voltsift.session import ResourceBudget, materialize, create_small_dataframe

# Default limit on the number of classes, since every tree node and task histogram holds a count per class.
MAX_CLASSES = 10_000

# A forest that caches more than the default per core has enough tasks to saturate the cluster by itself.
FOREST_CACHE_SETTING = "spark.voltsift.forestCacheBytesPerCore"
DEFAULT_FOREST_CACHE = 128 * 2**20

# Replaces the infinite intercept of a single-class fit; the probabilities agree to within double precision.
_CERTAIN_LOG_ODDS = {("0",): -40.0, ("1",): 40.0}

# The task count is sqrt(rows / _ROWS_PER_SQUARED_TASK) until tasks reach _MAX_ROWS_PER_TASK. Forests do a lot of work
# per row and pass. Other estimators make many short passes, so they need more rows to justify a task's overhead.
_ROWS_PER_SQUARED_TASK = 400
_MAX_ROWS_PER_TASK = 1_000_000
_OTHER_ROWS_PER_TASK = 6_500

# Up to this depth, traversing each tree is as fast as caching node IDs, and needs far less memory.
_SHALLOW_DEPTH = 5

_forest_cache_budget = ResourceBudget()


class NoTrainingRowsError(ValueError):
    """Raised when no training day has all the required features."""


def logistic_regression(family: str = "binomial") -> LogisticRegression:
    """Create an unregularised logistic regression with an intercept and at most 50 iterations."""
    return LogisticRegression(family=family, maxIter=50, regParam=0.0)


def random_forest(trees: int = 100, depth: int = 8) -> RandomForestClassifier:
    """Create a random forest with bootstrap sampling and Gini impurity."""
    return RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=SEED, cacheNodeIds=depth > _SHALLOW_DEPTH
    )


def gradient_boosted_trees() -> GBTClassifier:
    """Create a gradient-boosted classifier with 50 trees of depth 5 and logistic loss. Binary targets only."""
    return GBTClassifier(maxIter=50, maxDepth=5, stepSize=0.1, seed=SEED)


def decision_tree() -> DecisionTreeClassifier:
    """Create a decision tree with Gini impurity and a maximum depth of 8."""
    return DecisionTreeClassifier(maxDepth=8, seed=SEED)


@dataclass(frozen=True)
class Target:
    """The column to predict, and its class labels as strings in index order."""

    column: str
    classes: Sequence[str]

    @classmethod
    def any_fault(cls) -> Target:
        """Return the binary target for whether a day has a fault."""
        return cls("target_binary", ("0", "1"))

    @classmethod
    def fault_combination(
        cls, days: DataFrame, max_classes: int = MAX_CLASSES
    ) -> Target:
        """Return the multiclass target over the fault combinations in ``days``. Raise if they exceed ``max_classes``."""
        label_index = LabelIndex.fit(days, "target_multiclass")
        if label_index.size > max_classes:
            raise ValueError(
                f"{label_index.size} fault combinations are more than {max_classes}; raise max_classes"
            )
        return cls("target_multiclass", label_index.labels())

    def label(self) -> Column:
        """Return each row's class index."""
        return (
            F.array_position(
                F.lit(list(self.classes)), F.col(self.column).cast("string")
            )
            - 1
        )


@dataclass(frozen=True)
class DayModel:
    """A fitted pipeline of a feature assembler, a classifier and a label decoder."""

    pipeline: PipelineModel

    @property
    def features(self) -> list[str]:
        return self.pipeline.stages[0].getInputCols()

    @property
    def classifier(self) -> Model:
        return self.pipeline.stages[1]

    @property
    def classes(self) -> list[str]:
        return self.pipeline.stages[2].getLabels()

    def predict_class(self, days: DataFrame) -> DataFrame:
        """Add ``skipped`` and the most likely class label as ``prediction``, which is null for skipped rows."""
        return self._score(days, "prediction", F.col("predicted_class"))

    def predict_fault(self, days: DataFrame) -> DataFrame:
        """Add ``skipped``, the fault ``probability`` and a 0/1 ``prediction``. Requires a model of the binary target."""
        probabilities = vector_to_array(F.col("probability"))
        fault_probability = (
            probabilities[self.classes.index("1")]
            if "1" in self.classes
            else F.lit(0.0)
        )
        scored = self._score(days, "probability", fault_probability)
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    def _score(
        self, days: DataFrame, output_col: str, output_expr: Column
    ) -> DataFrame:
        skipped = has_missing_features(self.features)
        scored = self.pipeline.transform(days)
        return scored.select(
            *days.columns,
            skipped.alias("skipped"),
            F.when(~skipped, output_expr).alias(output_col),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Materialized labels and feature vectors that can be shared by multiple fits, including concurrent ones."""

    vectors: DataFrame
    size: int
    target: Target
    features: Sequence[str]

    @classmethod
    def build(
        cls, days: DataFrame, target: Target, features: Sequence[str]
    ) -> TrainingSet:
        """Build a training set from the rows of ``days`` with no missing features.

        MLlib draws bootstrap samples by row position, so rows are partitioned and sorted by key, with a partition
        count derived only from the row count. This makes models reproducible regardless of input partitioning,
        cluster size or executor loss.
        """
        complete_days = assemble_features(days, features)
        num_rows, class_indices = complete_days.agg(
            F.count("*"), F.collect_set(target.label())
        ).collect()[0]
        if not num_rows:
            raise NoTrainingRowsError("no training day has all features")
        if min(class_indices, default=-1) < 0:
            raise ValueError(f"{target.column} has values outside its classes")
        # Drop classes with no training rows: they can never be predicted but would widen every histogram and gradient.
        target = Target(
            target.column, [target.classes[index] for index in sorted(class_indices)]
        )
        # Without this metadata, MLlib makes an extra pass to count the classes and rejects more than 100.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(class_indices)}
        }

        vectors = complete_days.select(
            *DAY_KEY,
            target.label().cast("double").alias("label", metadata=label_metadata),
            array_to_vector(F.col("features")).alias("features"),
        )
        return cls(
            _repartition_and_sort(vectors, _num_training_partitions(num_rows)),
            num_rows,
            target,
            features,
        )

    def fit(self, classifier: Estimator) -> DayModel:
        """Fit any MLlib classifier that uses the default column names."""
        vectors = self.vectors
        reduced_partitions = math.ceil(self.size / _OTHER_ROWS_PER_TASK)
        if not isinstance(
            classifier, RandomForestClassifier
        ) and reduced_partitions < _num_training_partitions(self.size):
            # Coalescing would be cheaper, but it merges partitions by locality, which is not deterministic.
            vectors = _repartition_and_sort(vectors, reduced_partitions)
        assembler = VectorAssembler(
            inputCols=list(self.features), outputCol="features", handleInvalid="keep"
        )
        decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_class",
            labels=list(self.target.classes),
        )
        with self._room_for(classifier):
            return DayModel(
                PipelineModel([assembler, classifier.fit(vectors), decoder])
            )

    def _room_for(self, classifier: Estimator) -> AbstractContextManager:
        """Reserve cache budget for a forest, since concurrent large fits would evict each other's rows on every pass."""
        if not isinstance(classifier, RandomForestClassifier):
            return nullcontext()
        # Each cached row holds its binned features and, per tree, a bootstrap count and node IDs for three levels.
        ints_per_row = len(self.features) + classifier.getNumTrees() * (
            4 if classifier.getCacheNodeIds() else 1
        )
        spark = self.vectors.sparkSession
        bytes_per_core = int(
            spark.conf.get(FOREST_CACHE_SETTING, str(DEFAULT_FOREST_CACHE))
        )
        return _forest_cache_budget.take(
            self.size * ints_per_row * 4,
            bytes_per_core * spark.sparkContext.defaultParallelism,
        )


def fit_model(
    days: DataFrame, target: Target, features: Sequence[str], classifier: Estimator
) -> DayModel:
    """Fit a classifier on the rows with no missing features."""
    return TrainingSet.build(days, target, features).fit(classifier)


def feature_importances(
    days: DataFrame, target: Target, features: Sequence[str]
) -> dict[str, float]:
    """Return impurity-based feature importances from a random forest of 80 shallow trees."""
    forest = fit_model(
        days, target, features, random_forest(trees=80, depth=5)
    ).classifier
    return dict(
        zip(features, forest.featureImportances.toArray().tolist(), strict=True)
    )


def logistic_coefficients(days: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the change in fault log-odds per unit of each feature, with the fit's row count and mean log loss."""
    training_set = TrainingSet.build(days, Target.any_fault(), features)
    model = training_set.fit(logistic_regression()).classifier
    intercept = _CERTAIN_LOG_ODDS.get(
        tuple(training_set.target.classes), model.intercept
    )
    terms = [
        *zip(features, model.coefficients.toArray().tolist(), strict=True),
        ("intercept", intercept),
    ]
    # Without regularisation, the optimiser's objective equals the mean log loss.
    log_loss = model.summary.objectiveHistory[-1]
    rows = [
        (term, coefficient, training_set.size, log_loss) for term, coefficient in terms
    ]
    return create_small_dataframe(
        days.sparkSession,
        rows,
        "term string, coefficient double, n_rows bigint, log_loss double",
    )


def _num_training_partitions(num_rows: int) -> int:
    return math.ceil(
        max(math.sqrt(num_rows / _ROWS_PER_SQUARED_TASK), num_rows / _MAX_ROWS_PER_TASK)
    )


def _repartition_and_sort(vectors: DataFrame, num_partitions: int) -> DataFrame:
    return materialize(
        vectors.repartition(num_partitions, *DAY_KEY).sortWithinPartitions(*DAY_KEY)
    )
