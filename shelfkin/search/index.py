"""A persistent search index, backed by an append-only table of texts and their vectors."""

from __future__ import annotations

import io
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfkin.functions.vectors import is_sparse, l2_normalize
from shelfkin.operators.joins import skew_aware_join
from shelfkin.operators.ordering import with_row_number
from shelfkin.runtime import SizedFrame, materialize, row_bytes
from shelfkin.search.geometry import fit_centres, assign_cells
from shelfkin.search.neighbours import Corpus
from shelfkin.search.representations import Representation, load_representation
from shelfkin.search.rules import MatchRule
from shelfkin.sources.storage import Folder
from shelfkin.sources.tables import SEGMENT_COLUMN, Snapshot, Table

INDEX_METRICS = ("cosine", "euclidean")


class SearchIndex:
    """An index of ``(id, text, ..., text_index, vector)`` entries; ``text_index`` is the 0-based insertion order.

    The first append fixes the metric and the representation, including any vocabulary and term weights. Both are
    stored with the entries, so the table alone is enough to reopen the index. Dense vectors are stored as 32-bit
    floats, L2-normalized in a cosine index. Each is stored with its cell assignment, and every append adds
    centres for its own rows, so no fitting is needed at query time.
    """

    def __init__(self, table: Table):
        self.table = table
        self._centre_folder = Folder(table.spark, f"{table.location}/centres")
        self._loaded: dict[str, Representation] = {}
        # Cache the last prepared corpus by (version, rule, tie-breaker), since streaming jobs search repeatedly.
        self._corpus: Corpus | None = None
        self._searched: tuple | None = None

    @property
    def size(self) -> int:
        return self.table.properties().get("size", 0)

    @property
    def metric(self) -> str | None:
        return self.table.properties().get("metric")

    def entries(self) -> DataFrame:
        return self.table.read().drop(SEGMENT_COLUMN, "cell", "gap")

    def append(
        self,
        texts_df: DataFrame,
        representation: Representation | None = None,
        metric: str | None = None,
        order: Sequence[str] = ("id",),
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Append the rows with a non-null ``text``, ordered by ``order``. Existing entries are never modified.

        A new or cleared index requires ``representation``, and ``metric`` defaults to ``cosine``. On later appends both
        are optional, but must match the index if given. ``properties`` are committed together with the entries.
        """
        snapshot = self.table.snapshot()
        state = dict(snapshot.properties) if snapshot else {}
        offset = state.get("size", 0)
        self._check(state, representation, metric)
        numbered = with_row_number(
            texts_df.where(F.isnotnull("text")), order, "text_index", offset
        )
        # The caller's ids may not be unique, so use the row number as a surrogate key during embedding.
        input_df = (
            numbered.spread()
            .withColumnsRenamed({"id": "_id"})
            .withColumnRenamed("text_index", "id")
        )
        passthrough_cols = [name for name in input_df.columns if name != "id"]

        if offset:
            embedded_df = self._representation(state).embed(input_df, passthrough_cols)
        else:
            fitted, embedded_df = (
                representation or self._representation(state)
            ).fit_embed(input_df, passthrough_cols)
            folder = f"representations/{uuid.uuid4().hex}"
            fitted.save(self.table.spark, f"{self.table.location}/{folder}")
            self._loaded[folder] = fitted
            state.update(
                metric=metric or state.get("metric", "cosine"), representation=folder
            )

        entries_df = _to_storage_format(embedded_df, state["metric"]).withColumnRenamed(
            "id", "text_index"
        )
        entries_df = entries_df.withColumnRenamed("_id", "id").select(
            *texts_df.columns, "text_index", "vector"
        )
        if not is_sparse(entries_df.schema["vector"].dataType):
            entries_df = self._in_cells(materialize(entries_df), state)
        observation = Observation()
        size_exprs = (
            F.sum(row_bytes(entries_df.select(name))).alias(name)
            for name in entries_df.columns
        )
        staged = self.table.stage_segment(
            entries_df.observe(observation, *size_exprs), snapshot
        )
        state["bytes"] = {
            name: state.get("bytes", {}).get(name, 0) + (size or 0)
            for name, size in observation.get.items()
        }
        self.table.commit_partitions(
            staged,
            snapshot,
            {**state, **(properties or {}), "size": offset + numbered.rows},
        )

    def clear(self) -> None:
        """Truncate the index. The next append rebuilds it and may use any metric and representation."""
        if snapshot := self.table.snapshot():
            self.table.commit(Snapshot(snapshot.schema, SEGMENT_COLUMN, {}), snapshot)

    def search(
        self,
        queries_df: DataFrame,
        limit: int | None = 3,
        threshold: float | None = 0.8,
        columns: Sequence[str] = ("text_index", "id", "text"),
        ties: str = "text_index",
        recall: float | None = None,
    ) -> DataFrame:
        """Return ``(query_id, match_rank, *columns, score)`` for ``(id, text)`` queries.

        In a cosine index, the score is the cosine similarity and must be at least ``threshold``. In a Euclidean index,
        it is the squared distance and must be at most ``threshold``. Either ``limit`` or ``threshold`` may be ``None``.
        ``ties`` is the tie-breaker column and must be unique. The search is exact unless a target ``recall`` is given.
        """
        snapshot = self.table.snapshot()
        if snapshot is None or "metric" not in snapshot.properties:
            raise LookupError(f"The index {self.table.name} has not been built")
        state = snapshot.properties
        entries_df = self.table.read(snapshot)
        embedded_df = self._representation(state).embed(
            queries_df.where(F.isnotnull("text"))
        )
        sparse = is_sparse(entries_df.schema["vector"].dataType)
        metric = (
            "squared_euclidean"
            if state["metric"] == "euclidean"
            else "cosine" if sparse else "unit_dot"
        )

        def select_entries(*names: str) -> SizedFrame:
            return SizedFrame(
                entries_df.select(*names),
                state["size"],
                sum(state["bytes"][name] for name in names),
            )

        def load_cells() -> tuple[SizedFrame, np.ndarray]:
            return select_entries(ties, "vector", "cell", "gap").renamed(
                "id", "vector", "cell", "gap"
            ), self._centres(state)

        query_vectors_df = _to_storage_format(embedded_df, state["metric"])
        rule = MatchRule(metric, limit, threshold)
        if self._searched != (snapshot.version, rule, ties):
            self._corpus = Corpus(
                select_entries(ties, "vector").renamed("id", "vector"), rule, load_cells
            )
            self._searched = (snapshot.version, rule, ties)
        matches_df = (
            self._corpus.nearest(query_vectors_df)
            if recall is None
            else self._corpus.nearest_approximately(query_vectors_df, recall)
        )
        matches_df = matches_df.withColumnRenamed("match_id", ties)
        if extra_cols := [name for name in columns if name != ties]:
            matches_df = skew_aware_join(
                matches_df, select_entries(ties, *extra_cols), [ties], costly=True
            )
        return matches_df.select("query_id", "match_rank", *columns, "score")

    def _in_cells(self, entries: SizedFrame, state: dict[str, Any]) -> DataFrame:
        """Assign new dense entries to cells and sort each partition by cell.

        Updated centres are saved, and their file name is recorded in ``state``.
        """
        if not entries.rows:
            return entries.frame.withColumns({"cell": F.lit(0), "gap": F.lit(0.0)})
        rule = MatchRule(state["metric"])
        existing_centres = self._centres(state)
        points = entries.select(F.col("text_index").alias("id"), "vector")
        centres = fit_centres(points, rule, existing_centres, state.get("size", 0))
        if centres is not existing_centres:
            buffer, state["centres"] = io.BytesIO(), f"{uuid.uuid4().hex}.npy"
            np.save(buffer, centres)
            self._centre_folder.write_bytes(state["centres"], buffer.getvalue())
        return assign_cells(entries.frame, centres, rule).sortWithinPartitions("cell")

    def _centres(self, state: Mapping[str, Any]) -> np.ndarray | None:
        return (
            np.load(io.BytesIO(self._centre_folder.read_bytes(state["centres"])))
            if "centres" in state
            else None
        )

    def _check(
        self,
        state: Mapping[str, Any],
        representation: Representation | None,
        metric: str | None,
    ) -> None:
        if metric is not None and metric not in INDEX_METRICS:
            raise ValueError(f"Unknown metric {metric!r}; choose from {INDEX_METRICS}")
        if "representation" not in state:
            if representation is None:
                raise ValueError("Building an index needs a representation")
        elif metric not in (None, state["metric"]):
            raise ValueError(
                f"The index uses the metric {state['metric']!r}, not {metric!r}"
            )
        elif representation is not None:
            stored = self._representation(state).settings()
            provided = representation.settings()
            if mismatched := sorted(
                name
                for name in stored | provided
                if stored.get(name) != provided.get(name)
            ):
                raise ValueError(
                    f"The representation differs from the index's in: {', '.join(mismatched)}"
                )

    def _representation(self, state: Mapping[str, Any]) -> Representation:
        folder = state["representation"]
        if folder not in self._loaded:
            self._loaded[folder] = load_representation(
                self.table.spark, f"{self.table.location}/{folder}"
            )
        return self._loaded[folder]


def _to_storage_format(embedded_df: DataFrame, metric: str) -> DataFrame:
    if is_sparse(embedded_df.schema["vector"].dataType):
        return embedded_df
    return embedded_df.withColumn(
        "vector",
        (l2_normalize("vector") if metric == "cosine" else F.col("vector")).cast(
            "array<float>"
        ),
    )
