"""PCA projection of an ``(id, vector)`` DataFrame to 2D coordinates for plotting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import to_matrix
from shelfkin.runtime import (
    SizedFrame,
    arrow_batch_udf,
    materialize,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)


def compute_principal_axes(
    df: DataFrame, num_axes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector of a non-empty DataFrame and its top ``num_axes`` principal axes, one per row.

    Each task sums its own outer products, so only one dimension-by-dimension matrix is collected. Each axis is
    oriented so that its largest-magnitude component is positive; axes beyond the vector dimension are zero.
    """
    # Shift by one of the vectors to avoid catastrophic cancellation when the mean is large.
    origin = np.array(df.select("vector").first()[0], np.float64)
    width = len(origin) + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            shifted = np.c_[to_matrix(batch["vector"]) - origin, np.ones(len(batch))]
            gram += shifted.T @ shifted
        yield pa.record_batch(
            [np.arange(gram.size), gram.ravel()], names=["place", "total"]
        )

    sums = (
        df.select("vector")
        .mapInArrow(compute_moments, "place bigint, total double")
        .groupBy("place")
        .sum("total")
    )
    gram = sums.toArrow().sort_by("place").column(1).to_numpy().reshape(width, width)
    mean = gram[-1, :-1] / gram[-1, -1]
    _, eigenvectors = np.linalg.eigh(
        gram[:-1, :-1] / gram[-1, -1] - np.outer(mean, mean)
    )
    axes = eigenvectors.T[::-1][:num_axes]
    axes = axes * np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    return origin + mean, np.pad(axes, ((0, num_axes - len(axes)), (0, 0)))


def project_2d(df: DataFrame | SizedFrame) -> DataFrame:
    """Project the centered vectors onto their first two principal axes and return ``(id, x, y)``."""
    df = materialize(df.select("id", "vector"))
    if not df.rows:
        return df.frame.select("id", F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    mean, axes = compute_principal_axes(df.frame, 2)

    @arrow_batch_udf("x double, y double")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(axes @ (to_matrix(vectors) - mean).T), ["x", "y"]
        )

    return df.frame.withColumn("point", project("vector")).select("id", "point.*")
