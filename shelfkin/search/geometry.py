"""K-means centres that partition dense vectors into cells, and the distance bounds used to prune cells.

Each cell has a centre and a radius, measured as an angle for similarity metrics and as a Euclidean distance otherwise.
By the triangle inequality, a query's distance to any member is at least its distance to the centre minus the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import to_matrix, normalize_rows
from shelfkin.functions.vectors import divide, l2_normalize, vector_sum
from shelfkin.operators.ordering import top_n_per_group
from shelfkin.operators.splits import uniform_hash
from shelfkin.runtime import SizedFrame, arrow_batch_udf, pickle_module_by_value
from shelfkin.search.blocks import (
    VALUES_PER_BATCH,
    prepare,
    squared_distances,
    squared_row_norms,
)
from shelfkin.search.rules import MatchRule

pickle_module_by_value(__name__)

# Relative tolerance for floating-point error, applied to every bound.
TOLERANCE = 1e-6
# Centres are broadcast to every executor, so cap their total number of values. At 100 dimensions this allows
# sqrt(n) centres for up to 100 billion rows.
MAX_CENTRE_VALUES = 1 << 25
# Each k-means iteration moves a centre to the mean of a random sample of this many of its members.
SAMPLE_ROWS_PER_CELL = 32
KMEANS_ITERATIONS = 2


def distances_to_centres(
    points: np.ndarray, centres: np.ndarray, rule: MatchRule
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the angular or Euclidean distance from every point to every centre, in batches of points."""
    batch_size = VALUES_PER_BATCH // len(centres) + 1
    centre_sq_norms = squared_row_norms(centres)
    for start in range(0, len(points), batch_size):
        batch = slice(start, start + batch_size)
        if rule.is_similarity:
            yield batch, np.arccos(
                np.clip(normalize_rows(points[batch]) @ centres.T, -1, 1)
            )
        else:
            yield batch, np.sqrt(
                squared_distances(
                    points[batch] @ centres.T,
                    squared_row_norms(points[batch]),
                    centre_sq_norms,
                )
            )


def assign_cells(df: DataFrame, centres: np.ndarray, rule: MatchRule) -> DataFrame:
    """Add the index of the centre nearest to each ``vector`` as ``cell``, and the distance to it as ``gap``."""
    centres_bc = df.sparkSession.sparkContext.broadcast(centres)

    @arrow_batch_udf("cell int, gap double")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        cells = np.empty(len(vectors), np.int32)
        min_distances = np.empty(len(vectors))
        for batch, distances in distances_to_centres(
            prepare(vectors, rule), centres_bc.value, rule
        ):
            cells[batch], min_distances[batch] = distances.argmin(
                axis=1
            ), distances.min(axis=1)
        return pa.StructArray.from_arrays([cells, min_distances], ["cell", "gap"])

    return df.withColumn("_place", find_nearest_cell("vector")).select(
        *df.columns, "_place.*"
    )


def fit_centres(
    corpus: SizedFrame,
    rule: MatchRule,
    existing_centres: np.ndarray | None = None,
    n_existing_rows: int = 0,
) -> np.ndarray:
    """Fit about sqrt(n) centres for n rows with k-means. Centres affect speed, never the result of an exact search.

    ``corpus`` must be non-empty and have ``id`` and ``vector`` columns. For an incremental fit, ``existing_centres``
    keep their coordinates and indices, and new centres are added as the row count requires. Rows are assigned and
    averaged on the executors; only the centres are collected to the driver.
    """
    sample_key = uniform_hash("id", 1)
    dimension = (
        len(corpus.frame.first().vector)
        if existing_centres is None
        else existing_centres.shape[1]
    )
    centres = np.empty((0, dimension)) if existing_centres is None else existing_centres
    n_fixed = len(centres)
    n_new = (
        min(
            math.isqrt(n_existing_rows + corpus.rows),
            MAX_CENTRE_VALUES // max(dimension, 1),
        )
        - n_fixed
    )
    if n_new <= 0:
        return centres

    def to_centres(vectors: pa.ChunkedArray) -> np.ndarray:
        return (
            normalize_rows(to_matrix(vectors))
            if rule.is_similarity
            else to_matrix(vectors)
        )

    seeds_df = (
        corpus.frame.where(sample_key < (2 * n_new + 100) / corpus.rows)
        .orderBy(sample_key)
        .limit(n_new)
    )
    centres = np.r_[
        centres, np.unique(to_centres(seeds_df.toArrow()["vector"]), axis=0)
    ]
    sample_df = corpus.frame.where(
        sample_key < 2 * SAMPLE_ROWS_PER_CELL * len(centres) / corpus.rows
    ).select("id", "vector")
    mean = divide(
        vector_sum(
            F.collect_list(l2_normalize("vector") if rule.is_similarity else "vector")
        ),
        F.count("*"),
    )
    for _ in range(KMEANS_ITERATIONS):
        assigned_df = assign_cells(sample_df, centres, rule).where(
            F.col("cell") >= n_fixed
        )
        members_df = top_n_per_group(
            assigned_df, ["cell"], [sample_key], SAMPLE_ROWS_PER_CELL, "turn"
        )
        cells, means = members_df.groupBy("cell").agg(mean).toArrow().columns
        if len(cells):
            centres[cells.to_numpy()] = to_centres(means)
    return centres


def search_radius(min_scores: np.ndarray, rule: MatchRule) -> np.ndarray:
    """Return the largest angle or distance at which a row can still tie with each minimum signed score."""
    min_scores = min_scores - rule.resolution - TOLERANCE
    if rule.is_similarity:
        return np.arccos(np.clip(min_scores, -1, 1))
    return (
        -min_scores
        if rule.metric == "euclidean"
        else np.sqrt(np.maximum(-min_scores, 0))
    )


def pad_radius(
    search_radii: np.ndarray, centres: np.ndarray, cell_radii: np.ndarray
) -> np.ndarray:
    """Pad search radii to allow for floating-point error in the distances and cell radii they are compared with."""
    return search_radii + TOLERANCE * (
        1
        + np.abs(search_radii)
        + np.sqrt(squared_row_norms(centres).max())
        + cell_radii.max()
    )
