"""A model wrapper for saving, versioning and deploying word vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.models.base import Model
from shelfkin.operators.pooling import WordVectors
from shelfkin.runtime import SizedFrame, materialize
from shelfkin.sources.storage import Folder


@dataclass(frozen=True)
class WordVectorModel(Model):
    """Predicts the mean vector of the in-vocabulary tokens in ``input_column``, or a zero vector if there are none."""

    kind = "word_vectors"

    table: SizedFrame
    """The embedding table: ``word``, ``vector`` and any additional columns to save."""
    dimension: int
    input_column: str

    @classmethod
    def of(
        cls,
        vectors: DataFrame | SizedFrame,
        input_column: str,
        dimension: int | None = None,
    ) -> Self:
        table = materialize(vectors)
        return cls(table, WordVectors(table, dimension).dimension, input_column)

    @cached_property
    def word_vectors(self) -> WordVectors:
        return WordVectors(self.table, self.dimension)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``known_tokens``, the number of in-vocabulary tokens in each row."""
        embedded_df = self.word_vectors.embed(
            df.select(F.struct("*").alias("_input"), self.input_column),
            self.input_column,
        )
        return embedded_df.select(
            "_input.*", "known_tokens", F.col("vector").alias("prediction")
        )

    def write(self, folder: Folder) -> dict[str, Any]:
        self.table.frame.write.parquet(folder / "vectors")
        return {
            "dimension": self.dimension,
            "input_column": self.input_column,
            "schema": self.table.frame.schema.toNullable().toDDL(),
            "words": self.table.rows,
            "bytes": self.table.bytes,
        }

    @classmethod
    def read(cls, folder: Folder, state: dict[str, Any]) -> Self:
        vectors_df = folder.spark.read.schema(state["schema"]).parquet(
            folder / "vectors"
        )
        return cls(
            SizedFrame(vectors_df, state["words"], state["bytes"]),
            state["dimension"],
            state["input_column"],
        )
