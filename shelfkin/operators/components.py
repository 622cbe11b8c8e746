"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import dense_ranks
from shelfkin.operators.joins import skew_aware_join
from shelfkin.runtime import TASK_ROWS, SizedFrame, materialize, pickle_module_by_value

pickle_module_by_value(__name__)


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until the graph is a star forest, which
    takes a roughly logarithmic number of iterations even for long chains. Each iteration starts by collapsing the
    edges within each partition into stars.
    """
    endpoints = (
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = df.select(*endpoints).where(F.col("node") != F.col("root"))
    while True:
        edges = materialize(_collapse_locally(materialize(edges))).frame
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)).frame)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("node", "root")).alias("side", "name")
    )
    is_violation = (F.min("side") == 0) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("name")
        .agg(is_violation.alias("breaks"))
        .where("breaks")
        .isEmpty()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = skew_aware_join(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = skew_aware_join(edges, _min_root_per_node(edges), ["node"])
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _collapse_locally(edges: SizedFrame) -> DataFrame:
    rows_per_task = TASK_ROWS.of(edges.frame.sparkSession)

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= rows_per_task:
                yield _collapse_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _collapse_to_stars(pa.concat_batches(buffer))

    coalesced_df = edges.frame.coalesce(edges.rows // rows_per_task + 1)
    return coalesced_df.mapInArrow(collapse_partition, coalesced_df.schema.toNullable())


def _collapse_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce a batch of edges to one star per connected component."""
    ranks, node_ids = dense_ranks(pa.concat_arrays(edges.columns))
    endpoints = ranks.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch(
        [node_ids.take(non_roots), node_ids.take(roots[non_roots])],
        names=["node", "root"],
    )
