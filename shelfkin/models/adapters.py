"""Adapters for external models: fitted MLlib pipelines, Python functions on pandas batches and logged predictions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, Self

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.models.base import Model
from shelfkin.sources.storage import Folder


@dataclass(frozen=True)
class MllibModel(Model):
    """Wraps a fitted MLlib pipeline whose final stage outputs ``prediction``."""

    kind = "mllib"

    stages: PipelineModel

    def predict(self, df: DataFrame) -> DataFrame:
        return self.stages.transform(df).select(*df.columns, "prediction")

    def write(self, folder: Folder) -> dict[str, Any]:
        self.stages.save(folder / "stages")
        return {}

    @classmethod
    def read(cls, folder: Folder, state: dict[str, Any]) -> Self:
        return cls(PipelineModel.load(folder / "stages"))


@dataclass(frozen=True)
class PythonModel(Model):
    """Wraps a function that takes a pandas batch with all input columns and returns one prediction per row.

    The function is pickled, so only load these models from trusted locations.
    """

    kind = "python"

    function: Callable[[pd.DataFrame], Any]
    result_type: str = "double"

    def predict(self, df: DataFrame) -> DataFrame:
        predict_fn = self.function

        @F.pandas_udf(self.result_type)
        def predict_batch(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(list(predict_fn(batch)))

        return df.withColumn("prediction", predict_batch(F.struct("*")))

    def write(self, folder: Folder) -> dict[str, Any]:
        folder.write_bytes("function.pickle", cloudpickle.dumps(self.function))
        return {"result_type": self.result_type}

    @classmethod
    def read(cls, folder: Folder, state: dict[str, Any]) -> Self:
        return cls(
            cloudpickle.loads(folder.read_bytes("function.pickle")),
            state["result_type"],
        )


@dataclass(frozen=True)
class LoggedModel(Model):
    """Reads an external model's logged predictions from ``column`` so the model can be versioned and validated."""

    kind = "logged"

    column: str

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", F.col(self.column))
