"""A non-linear 2D embedding that places every vector close to its nearest neighbours.

As in LargeVis (Tang et al., 2016) and UMAP (McInnes et al., 2018), neighbours attract each other and negative samples
repel. Positions are initialized with PCA, and every epoch is one distributed gradient step over all edges.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.operators.descent import descend
from shelfkin.operators.projection import project_2d
from shelfkin.operators.splits import uniform_hash, sample_weighted
from shelfkin.runtime import SizedFrame, materialize, pickle_module_by_value
from shelfkin.search.neighbours import nearest_neighbours
from shelfkin.search.rules import MatchRule

pickle_module_by_value(__name__)

# Number of negative samples per point, drawn from all points, and the repulsion weight of each sample.
NEGATIVE_SAMPLES = 100
REPULSION = 0.15
INITIAL_SPREAD = 2.0
INITIAL_LEARNING_RATE = 2.0


def neighbour_map(
    rows: DataFrame | SizedFrame, neighbours: int = 30, epochs: int = 20, seed: int = 42
) -> DataFrame:
    """Embed ``(id, vector)`` rows as ``(id, x, y)`` using cosine neighbours, giving nearer ones more weight."""
    rows = materialize(rows.select("id", "vector"))
    projected = materialize(project_2d(rows))
    if not projected.rows:
        return projected.frame
    matches = nearest_neighbours(rows, MatchRule(limit=neighbours, threshold=None))
    positives = matches.select(
        "query_id", "match_id", F.col("match_rank") ** -0.75, F.lit(0.0)
    )
    negatives = sample_weighted(
        projected.frame, projected, F.lit(1), NEGATIVE_SAMPLES, seed
    )
    edges = positives.union(
        negatives.select("id", "other", F.lit(0.0), F.lit(REPULSION))
    ).toDF("id", "other", "pull", "push")

    learning_rates = np.linspace(INITIAL_LEARNING_RATE, 0, epochs, endpoint=False)
    positions = descend(
        _initial_positions(projected.frame, seed),
        materialize(edges),
        _compute_forces,
        learning_rates,
    )
    return positions.select(
        "id", F.col("vector")[0].alias("x"), F.col("vector")[1].alias("y")
    )


def _initial_positions(projected: DataFrame, seed: int) -> DataFrame:
    """Scale the linear projection to ``INITIAL_SPREAD`` and add jitter to separate duplicate vectors."""
    scale = INITIAL_SPREAD / max(projected.agg(F.stddev_pop("x")).first()[0], 1e-9)
    jittered = (
        F.col(axis) * scale + uniform_hash(F.struct("id", F.lit(axis)), seed) / 100
        for axis in "xy"
    )
    return projected.select("id", F.array(*jittered).alias("vector"))


def _compute_forces(
    positions: np.ndarray, others: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    deltas = others - positions
    squared_distances = np.einsum("ij,ij->i", deltas, deltas)
    attraction, repulsion = weights / (1 + squared_distances)
    return (attraction - repulsion / (0.1 + squared_distances))[
        :, None
    ] * deltas, attraction
