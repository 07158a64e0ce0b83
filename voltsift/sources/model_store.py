"""Persistence for fitted models. As with tables, only committed saves are visible and none is overwritten."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from voltsift.operators.models import DayModel
from voltsift.session import create_small_dataframe
from voltsift.sources.tables import Table


class ModelStore:
    """A directory of MLlib pipelines, with a single-row table recording the current pipeline and its features."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._current = Table(spark, posixpath.join(path, "current"))

    def exists(self) -> bool:
        return self._current.exists()

    def save(self, model: DayModel) -> None:
        model_dir = f"pipeline-{uuid.uuid4().hex}"
        model.pipeline.save(posixpath.join(self.path, model_dir))
        pointer_df = create_small_dataframe(
            self.spark,
            [(model_dir, model.features)],
            "folder string, features array<string>",
        )
        self._current.write(pointer_df)

    def load(self) -> DayModel:
        return DayModel(
            PipelineModel.load(
                posixpath.join(self.path, self._current.read().first().folder)
            )
        )
