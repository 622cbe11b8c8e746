"""Nearest-neighbour search between DataFrames of ``(id, vector)``, dense or sparse, with unique, non-null ids.

A search returns ``(query_id, match_rank, match_id, score)``. The strategy depends on the measured input sizes:

* small corpus: broadcast the corpus and scan the queries;
* few queries: broadcast the queries and scan the corpus;
* both sides large and dense: prune cells using score bounds (:mod:`shelfkin.search.cells`);
* both sides large and sparse: join on rare terms (:mod:`shelfkin.search.rare_terms`);
* both sides large and the rule allows no pruning: score all pairs, tile by tile.

When both sides are large, query vectors are deduplicated before the search.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property, reduce

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.vectors import is_sparse
from shelfkin.operators.joins import skew_aware_join, selective_join
from shelfkin.operators.ordering import top_n_per_group
from shelfkin.operators.rows import hash128
from shelfkin.operators.splits import sample_rows
from shelfkin.runtime import SizedFrame, materialize, measure
from shelfkin.search import rare_terms
from shelfkin.search.cells import CellIndex, prune_duplicate_vectors
from shelfkin.search.geometry import fit_centres, assign_cells
from shelfkin.search.rules import MatchRule, match_schema
from shelfkin.search.tiles import (
    search_broadcast_queries,
    search_grid,
    search_broadcast_corpus,
)

# Above this many queries, partitioning the corpus into cells is cheaper than a full scan per query.
MAX_BROADCAST_QUERIES = 2048
# Below this many pairs, brute-force scoring of sparse vectors is cheaper than setting up the join on rare terms.
MAX_BRUTE_FORCE_SPARSE_PAIRS = 100_000_000


class Corpus:
    """Vectors to search with a fixed match rule. The broadcast and the cell index are cached between searches."""

    def __init__(
        self,
        rows: DataFrame | SizedFrame,
        rule: MatchRule,
        load_cells: Callable[[], tuple[SizedFrame, np.ndarray]] | None = None,
    ):
        """Pass ``load_cells`` to skip fitting: it returns the stored rows, with ``cell`` and ``gap``, and centres."""
        self.rows = materialize(rows.select("id", "vector"))
        self.rule = rule
        self._sparse = is_sparse(self.rows.frame.schema["vector"].dataType)
        self._placement = load_cells or self._fitted_cells
        # Queries with the same vector share a search, so fetch one extra match if self-matches are removed later.
        self._shared_rule = replace(rule, limit=rule.needed, exclude_self=False)

    def nearest(self, queries: DataFrame | SizedFrame) -> DataFrame:
        """Return the exact nearest neighbours of each query."""
        rule = self.rule
        queries = queries if queries is self.rows else queries.select("id", "vector")
        if self._sparse and rare_terms.supports_rule(rule):
            queries = materialize(queries)
            if (
                not self.rows.broadcastable
                or queries.rows * self.rows.rows > MAX_BRUTE_FORCE_SPARSE_PAIRS
            ):
                return rank(
                    rare_terms.candidate_matches(queries, self.rows, rule), rule
                )
        if self.rows.broadcastable:
            queries_df = (
                queries.spread() if isinstance(queries, SizedFrame) else queries
            )
            return search_broadcast_corpus(
                queries_df,
                self._shared,
                rule,
                match_schema(queries_df, self.rows.frame),
            )

        queries = materialize(queries)
        if queries.broadcastable and queries.rows <= MAX_BROADCAST_QUERIES:
            return rank(
                search_broadcast_queries(queries.frame, self.rows.spread(), rule), rule
            )
        if rule.limit is None and rule.threshold is None:
            return rank(search_grid(queries, self.rows, rule), rule)
        return self._once_per_vector(
            queries, self._search_tiles if self._sparse else self._search_cells
        )

    def nearest_approximately(
        self,
        queries: DataFrame | SizedFrame,
        recall: float = 0.97,
        tuning_sample_size: int = 1000,
    ) -> DataFrame:
        """Return the approximate nearest neighbours of each query, with exact scores.

        Each query probes only its nearest cells. The number of probes needed to reach ``recall`` is estimated from
        an exact search on ``tuning_sample_size`` randomly sampled queries; the error of that estimate does not depend
        on the total number of queries. Sparse vectors always use exact search.
        """
        rule = self.rule
        if rule.limit is None:
            raise ValueError("An approximate search needs a limit")
        if self._sparse or self.rows.frame.isEmpty():
            return self.nearest(queries)
        queries = materialize(queries.select("id", "vector"))
        sample = materialize(
            sample_rows(queries, "id", tuning_sample_size, seed=2)
        ).frame
        true_matches = rank(
            search_broadcast_queries(sample, self.rows.frame, rule), rule
        )
        probes = self._cells.probes_for(sample, true_matches, recall)
        return self._once_per_vector(
            queries,
            lambda df: self._cells.search_nearest_cells(
                materialize(df).spread(), probes
            ),
        )

    @cached_property
    def _shared(self) -> Broadcast:
        table = self.rows.frame.toArrow()
        return self.rows.frame.sparkSession.sparkContext.broadcast(
            table.take(pc.sort_indices(table["id"]))
        )

    @cached_property
    def _cells(self) -> CellIndex:
        return CellIndex(*self._placement(), self._shared_rule)

    def _fitted_cells(self) -> tuple[SizedFrame, np.ndarray]:
        centres = fit_centres(
            self.rows if self.rows.exact else measure(self.rows.frame), self.rule
        )
        return (
            materialize(assign_cells(self.rows.spread(), centres, self.rule)),
            centres,
        )

    def _once_per_vector(
        self, queries: SizedFrame, search: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Search each distinct vector once, then join its matches back to all queries with that vector.

        A query with a unique vector keeps its id through the search, so its matches are shuffled only for ranking.
        """
        hashed = queries.frame.withColumn("asked", hash128("vector"))
        duplicate_keys = materialize(
            hashed.groupBy("asked").count().where("count > 1").drop("count")
        )
        duplicates, unique = (
            selective_join(hashed, duplicate_keys, ["asked"], how)
            for how in ("left_semi", "left_anti")
        )
        deduplicated = unique.drop("asked").unionByName(
            duplicates.drop("id").dropDuplicates(["asked"]), True
        )
        matches = rank(
            search(deduplicated.select(F.struct("id", "asked").alias("id"), "vector")),
            self._shared_rule,
        )
        if self.rule.exclude_self:
            matches = _exclude_self_matches(matches, self.rule)
        matches = materialize(
            matches.selectExpr("query_id.*", "match_rank", "match_id", "score")
        )

        shared = measure(matches.frame.where(F.isnotnull("asked")).drop("id"))
        expanded = skew_aware_join(
            duplicates.selectExpr("id AS query_id", "asked"), shared, ["asked"]
        ).drop("asked")
        if self.rule.exclude_self:
            expanded = rank(expanded.where("query_id != match_id"), self.rule)
        return expanded.union(matches.frame.where(F.isnull("asked")).drop("asked"))

    def _search_tiles(self, queries: DataFrame) -> DataFrame:
        return search_grid(
            materialize(queries),
            prune_duplicate_vectors(self.rows, self._shared_rule),
            self._shared_rule,
        )

    def _search_cells(self, queries: DataFrame) -> DataFrame:
        """Search each query's own cell for a score bound, then use that bound to prune the other cells."""
        return self._cells.search_other_cells(self._cells.with_floors(queries))


def _exclude_self_matches(matches: DataFrame, rule: MatchRule) -> DataFrame:
    """Remove self-matches for queries with a unique vector and re-rank. Expects one extra match per query."""
    is_duplicate = F.isnotnull("query_id.asked")
    filtered = matches.where(is_duplicate | (F.col("query_id.id") != F.col("match_id")))
    ranked = rank(filtered, replace(rule, limit=None))
    return (
        ranked
        if rule.limit is None
        else ranked.where(is_duplicate | (F.col("match_rank") <= rule.limit))
    )


def nearest(
    queries: DataFrame | SizedFrame, corpus: DataFrame | SizedFrame, rule: MatchRule
) -> DataFrame:
    """Return the exact nearest neighbours of each query."""
    return Corpus(corpus, rule).nearest(queries)


def nearest_approximately(
    queries: DataFrame | SizedFrame,
    corpus: DataFrame | SizedFrame,
    rule: MatchRule,
    recall: float = 0.97,
) -> DataFrame:
    """Return the approximate nearest neighbours of each query, targeting the given ``recall``."""
    return Corpus(corpus, rule).nearest_approximately(queries, recall)


def nearest_neighbours(rows: DataFrame | SizedFrame, rule: MatchRule) -> DataFrame:
    """Return each row's exact nearest neighbours within the same DataFrame, excluding self-matches."""
    corpus = Corpus(rows, replace(rule, exclude_self=True))
    return corpus.nearest(corpus.rows)


def nearest_neighbours_by_dimension(rows: SizedFrame, rule: MatchRule) -> DataFrame:
    """Run :func:`nearest_neighbours` on dense vectors of mixed dimensions, comparing only those of equal dimension."""
    dims = [row[0] for row in rows.frame.select(F.size("vector")).distinct().collect()]
    if len(dims) <= 1:
        return nearest_neighbours(rows, rule)
    return reduce(
        DataFrame.union,
        (
            nearest_neighbours(rows.frame.where(F.size("vector") == n), rule)
            for n in dims
        ),
    )


def score_matrix(
    left: DataFrame | SizedFrame,
    right: DataFrame | SizedFrame,
    metric: str,
    decimals: int | None = None,
) -> DataFrame:
    """Return the full pairwise score matrix of ``left`` and ``right`` as ``(query_id, match_id, score)`` rows."""
    # Dropping the rank lets Spark optimize away the shuffle and sort that would compute it.
    return nearest(
        left, right, MatchRule(metric, limit=None, threshold=None, decimals=decimals)
    ).drop("match_rank")


def rank(pairs: DataFrame, rule: MatchRule) -> DataFrame:
    """Rank partial results, or any distinct ``(query_id, match_id, score)`` rows, and apply the per-query limit."""
    ranked = top_n_per_group(
        pairs.drop("match_rank"), ["query_id"], rule.order(), rule.limit, "match_rank"
    )
    return ranked.select("query_id", "match_rank", "match_id", "score")


def group_matches_by_query(
    matches: DataFrame, key: str, match: str, name: str
) -> DataFrame:
    """Aggregate top-k results into one row per query: ``key`` and an array of ``(match, score)`` sorted by rank."""
    entry = F.struct(F.col("match_id").alias(match), "score").alias("entry")
    sorted_entries = F.sort_array(F.collect_list(F.struct("match_rank", entry)))[
        "entry"
    ]
    return matches.groupBy(F.col("query_id").alias(key)).agg(sorted_entries.alias(name))
