"""Indexing of class labels by frequency."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.operators.joins import broadcast_if_small
from voltsift.session import materialize


@dataclass(frozen=True)
class LabelIndex:
    """A lookup table of ``size`` classes (``label``, ``n_days``, ``label_index``), the most frequent at index 0."""

    table: DataFrame
    size: int

    @classmethod
    def fit(cls, days: DataFrame, column: str = "target_multiclass") -> LabelIndex:
        """Index the labels by descending frequency, breaking ties by code point.

        A range-partitioned sort numbers them within each partition, and per-partition offsets make the indices
        contiguous, so no single task has to hold all classes.
        """
        counts = (
            days.groupBy(F.col(column).alias("label"))
            .agg(F.count("*").alias("n_days"))
            .dropna()
        )
        position_columns = {
            "part": F.spark_partition_id(),
            "id": F.monotonically_increasing_id(),
        }
        ordered = materialize(
            counts.orderBy(F.desc("n_days"), "label").withColumns(position_columns)
        )
        offsets = [0] * ordered.rdd.getNumPartitions()
        n_classes = 0
        for partition_id, first_id, n_rows in sorted(
            ordered.groupBy("part").agg(F.min("id"), F.count("*")).collect()
        ):
            offsets[partition_id] = n_classes - first_id
            n_classes += n_rows
        index = F.col("id") + F.lit(offsets).cast("array<bigint>")[F.col("part")]
        return cls(
            ordered.select("label", "n_days", index.cast("int").alias("label_index")),
            n_classes,
        )

    def index(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Add each row's class index. Unseen and null labels get ``size``, one past the last class."""
        lookup = broadcast_if_small(
            self.table.select(
                F.col("label").alias(column), F.col("label_index").alias(output)
            )
        )
        index = F.coalesce(output, F.lit(self.size)).alias(output)
        return df.join(lookup, column, "left").select(*df.columns, index)

    def labels(self) -> list[str]:
        """Return the labels in index order."""
        return [
            label
            for _, label in sorted(self.table.select("label_index", "label").collect())
        ]
