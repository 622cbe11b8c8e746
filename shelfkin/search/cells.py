"""Search a large dense corpus by partitioning it into cells of nearby vectors.

An exact search only needs to probe the cells that could hold a vector closer to the query than its worst acceptable
match. In a distant cell, it only scores the members that lie far enough from the centre. Probing just the few nearest
cells makes the search approximate.

Cells are the unit of pruning and tiles are the unit of shuffling: small neighbouring cells share a tile, and an
oversized cell is split across several. An exact search may need nearly every tile for every query, so it materializes
the tiles once and streams them against buckets of queries (the ``lane`` column). No vector is shuffled more than once.

Score bounds, including the ``floor`` column, use signed scores (``rule.sign * score``), where higher is always better.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfkin.arrays import to_contiguous_array, run_starts, to_list_array
from shelfkin.functions.vectors import array_literal
from shelfkin.operators.joins import skew_aware_join, selective_join
from shelfkin.operators.ordering import top_n_per_group
from shelfkin.operators.packing import (
    BLOCK_BYTES,
    rebatch_as_tables,
    serialize_table,
    pack_partitions,
    block_nested_loop_join,
    unpack,
)
from shelfkin.runtime import (
    SizedFrame,
    arrow_batch_udf,
    materialize,
    pickle_module_by_value,
)
from shelfkin.search.blocks import (
    VALUES_PER_BATCH,
    CorpusBlock,
    CandidateGroup,
    prepare,
    squared_row_norms,
)
from shelfkin.search.geometry import distances_to_centres, search_radius, pad_radius
from shelfkin.search.rules import MatchRule, match_schema
from shelfkin.search.tiles import (
    replicate_to_buckets,
    assign_bucket,
    rows_per_tile,
    search_tiles,
)

pickle_module_by_value(__name__)

# Maximum number of queries scored against the same cell members. Larger batches add unnecessary comparisons.
QUERY_BATCH_SIZE = 512


def prune_duplicate_vectors(corpus: SizedFrame, rule: MatchRule) -> SizedFrame:
    """Keep the ``rule.needed`` lowest ids per vector. Ties are broken by id, so other duplicates can never match."""
    if rule.limit is None:
        return corpus
    hashed_df = corpus.frame.withColumn("_content", F.xxhash64("vector"))
    hot_keys = materialize(
        hashed_df.groupBy("_content")
        .count()
        .where(F.col("count") > rule.needed)
        .drop("count")
    )
    duplicates_df, other_df = (
        selective_join(hashed_df, hot_keys, ["_content"], how)
        for how in ("left_semi", "left_anti")
    )
    capped_df = top_n_per_group(
        duplicates_df, ["_content", "vector"], ["id"], rule.needed, "copy"
    ).drop("copy")
    return materialize(other_df.unionByName(capped_df).select(corpus.frame.columns))


def _spatial_order(centres: np.ndarray) -> np.ndarray:
    """Order the centres for spatial locality by recursively bisecting along a direction of large spread."""
    if len(centres) <= 2:
        return np.arange(len(centres))
    pivot_a = centres[squared_row_norms(centres - centres[0]).argmax()]
    pivot_b = centres[squared_row_norms(centres - pivot_a).argmax()]
    halves = np.array_split(np.argsort(centres @ (pivot_b - pivot_a), kind="stable"), 2)
    return np.concatenate([half[_spatial_order(centres[half])] for half in halves])


def _sizes_and_radii(
    assigned_df: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    cell_stats = assigned_df.groupBy("cell").agg(F.count("*"), F.max("gap")).toArrow()
    cells, counts, max_distances = (column.to_numpy() for column in cell_stats.columns)
    sizes = np.zeros(n_cells, np.int64)
    radii = np.full(n_cells, -np.inf)
    sizes[cells], radii[cells] = counts, max_distances
    return sizes, radii


class _CellLayout(NamedTuple):
    """The centre, radius (``-inf`` if empty) and tile range of each cell."""

    centres: np.ndarray
    radii: np.ndarray
    first_tile: np.ndarray
    tile_count: np.ndarray


def _pack_cells_into_tiles(
    sizes: np.ndarray, order: np.ndarray, tile_capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack cells into tiles in the given order, and return each cell's first tile and tile count."""
    tile_counts = np.maximum(1, -(-sizes // tile_capacity))
    first_tiles = np.zeros_like(tile_counts)
    tile = 0
    rows_in_tile = 0
    for cell in order:
        if rows_in_tile and rows_in_tile + sizes[cell] > tile_capacity:
            tile, rows_in_tile = tile + 1, 0
        first_tiles[cell] = tile
        tile = tile + tile_counts[cell] - 1
        rows_in_tile = rows_in_tile + sizes[cell]
    return first_tiles, tile_counts


def _tiles_for_cells(probe_mask: np.ndarray, layout: _CellLayout) -> pa.Array:
    """For each row of a query-by-cell mask, return the distinct tiles that contain its cells."""
    rows, cells = np.nonzero(probe_mask)
    counts = layout.tile_count[cells]
    tiles = np.repeat(
        layout.first_tile[cells] - (np.cumsum(counts) - counts), counts
    ) + np.arange(counts.sum())
    packed_keys = np.sort(np.repeat(rows, counts) << 32 | tiles)
    packed_keys = packed_keys[run_starts(packed_keys)]
    return to_list_array(
        packed_keys.astype(np.int32),
        np.bincount(packed_keys >> 32, minlength=len(probe_mask)),
    )


def _centre_distance_offsets(layout: _CellLayout) -> np.ndarray:
    """Return the offset to subtract from each centre distance: 0, or ``-inf`` to exclude an empty cell."""
    return np.minimum(layout.radii, 0)


def _route_queries(
    queries: np.ndarray, layout: _CellLayout, rule: MatchRule, n_probes: int
) -> pa.Array:
    """Return the search radius covering each query's ``n_probes`` nearest cells, and the tiles that contain them."""
    search_radii = np.empty(len(queries))
    tiles = []
    kth = min(n_probes, len(layout.centres)) - 1
    for batch, distances in distances_to_centres(queries, layout.centres, rule):
        adjusted = distances - _centre_distance_offsets(layout)
        search_radii[batch] = pad_radius(
            np.partition(adjusted, kth, axis=1)[:, kth], layout.centres, layout.radii
        )
        tiles.append(_tiles_for_cells(adjusted <= search_radii[batch, None], layout))
    return pa.StructArray.from_arrays(
        [search_radii, pa.concat_arrays(tiles)], ["reach", "tiles"]
    )


def _find_candidate_tiles(
    query_table: pa.Table, layout: _CellLayout, rule: MatchRule
) -> pa.Array:
    """Return a single list of the tiles where any query could score at least its ``floor``."""
    search_radii = pad_radius(
        search_radius(query_table["floor"].to_numpy(), rule),
        layout.centres,
        layout.radii,
    )
    probe_mask = np.zeros((1, len(layout.centres)), bool)
    for batch, distances in distances_to_centres(
        prepare(query_table["vector"], rule), layout.centres, rule
    ):
        probe_mask |= (distances - layout.radii <= search_radii[batch, None]).any(
            axis=0
        )
    return _tiles_for_cells(probe_mask, layout)


def _probe_tile(
    query_table: pa.Table, tile: pa.Table, layout: _CellLayout, rule: MatchRule
) -> Iterator[pa.RecordBatch]:
    """Search each cell of a tile with the queries whose search radius (``reach``) covers its centre."""
    ids = to_contiguous_array(query_table["id"])
    queries = prepare(query_table["vector"], rule)
    search_radii = query_table["reach"].to_numpy()
    tile = tile.sort_by("cell")
    cells, starts, sizes = np.unique(
        tile["cell"].to_numpy(), return_index=True, return_counts=True
    )
    probe_mask = np.empty((len(cells), len(ids)), bool)
    for batch, distances in distances_to_centres(queries, layout.centres[cells], rule):
        probe_mask[:, batch] = (distances <= search_radii[batch, None]).T
    for start, size, query_idx in zip(starts, sizes, map(np.flatnonzero, probe_mask)):
        if len(query_idx):
            members = tile.slice(start, size)
            yield from CorpusBlock(members["id"], members["vector"], rule).search(
                ids.take(query_idx), queries[query_idx]
            )


def _iter_candidate_groups(
    queries: np.ndarray,
    min_scores: np.ndarray,
    members: pa.Table,
    layout: _CellLayout,
    rule: MatchRule,
) -> Iterator[CandidateGroup]:
    """Pair each query exactly once with every ``(cell, gap)`` row that could meet its minimum score.

    By the triangle inequality, a member's distance to a query is at least the query's distance to the centre minus
    the member's own (``gap``). Most members are much closer to the centre than the cell radius.
    """
    search_radii = pad_radius(
        search_radius(min_scores, rule), layout.centres, layout.radii
    )
    cells = members["cell"].to_numpy()
    member_distances = members["gap"].to_numpy()
    order = np.lexsort((member_distances, cells))
    starts = run_starts(cells[order])
    for batch, distances in distances_to_centres(
        queries, layout.centres[cells[order[starts]]], rule
    ):
        for member_idx, min_distances in zip(
            np.split(order, starts[1:]), distances.T - search_radii[batch]
        ):
            query_idx = np.flatnonzero(
                min_distances <= member_distances[member_idx[-1]]
            )
            query_idx = query_idx[np.argsort(min_distances[query_idx])]
            group_size = min(QUERY_BATCH_SIZE, VALUES_PER_BATCH // len(member_idx) + 1)
            member_starts = np.searchsorted(
                member_distances[member_idx], min_distances[query_idx[::group_size]]
            )
            for start, member_start in zip(
                range(0, len(query_idx), group_size), member_starts
            ):
                yield batch.start + query_idx[start : start + group_size], member_idx[
                    member_start:
                ]


def _search_tile(
    query_table: pa.Table,
    tile: pa.Table,
    layout: _CellLayout,
    rule: MatchRule,
    top_scores: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the matches in a tile that meet each query's minimum score (``floor``).

    ``top_scores`` holds each query's running top-k signed scores in ascending order and is updated in place. Matches
    that score below all of them are pruned.
    """
    ids = to_contiguous_array(query_table["id"])
    queries = prepare(query_table["vector"], rule)
    min_scores = query_table["floor"].to_numpy()
    min_scores = (
        min_scores if top_scores is None else np.maximum(min_scores, top_scores[:, 0])
    )
    block = CorpusBlock(tile["id"], tile["vector"], rule)
    groups = _iter_candidate_groups(
        queries, min_scores, tile.select(["cell", "gap"]).take(block.rows), layout, rule
    )
    for matches in block.search_among(
        pa.array(np.arange(len(ids))), queries, min_scores, groups
    ):
        if top_scores is not None:
            _update_top_scores(top_scores, matches, rule)
        yield matches.set_column(0, "query_id", ids.take(matches["query_id"]))


def _update_top_scores(
    top_scores: np.ndarray, matches: pa.RecordBatch, rule: MatchRule
) -> None:
    """Merge ranked matches into ``top_scores`` in place. Each ``query_id`` is a row index into ``top_scores``."""
    rows, inverse = np.unique(matches["query_id"].to_numpy(), return_inverse=True)
    signed_scores = np.full((len(rows), rule.limit), -np.inf)
    signed_scores[inverse, matches["match_rank"].to_numpy() - 1] = (
        rule.sign * matches["score"].to_numpy()
    )
    top_scores[rows] = np.sort(np.c_[top_scores[rows], signed_scores], axis=1)[
        :, rule.limit :
    ]


def _home_cell_lower_bounds(
    query_table: pa.Table, tile: pa.Table, rule: MatchRule
) -> np.ndarray:
    """Compute each query's minimum score from its k-th best match in its nearest (``home``) cell within this tile."""
    top_scores = np.full((len(query_table), rule.limit), -np.inf)
    queries = prepare(query_table["vector"], rule)
    home_cells = query_table["home"].to_numpy()
    cells = tile["cell"].to_numpy()
    for cell in np.intersect1d(home_cells, cells):
        query_idx = np.flatnonzero(home_cells == cell)
        members = tile.filter(cells == cell)
        for matches in CorpusBlock(members["id"], members["vector"], rule).search(
            pa.array(query_idx), queries[query_idx]
        ):
            _update_top_scores(top_scores, matches, rule)
    return np.maximum(top_scores[:, 0], rule.floor)


def _rows_per_block(dataset: SizedFrame) -> int:
    return max(
        1,
        min(
            rows_per_tile(dataset), BLOCK_BYTES * dataset.rows // max(dataset.bytes, 1)
        ),
    )


def _salted_partition_id(
    starts: np.ndarray, counts: np.ndarray, key_col: str, salt: Column
) -> Column:
    """Use ``salt`` to pick one of the ``counts[key]`` consecutive partition ids that begin at ``starts[key]``."""
    start, count = (
        array_literal(values.tolist(), "bigint")[F.col(key_col)]
        for values in (starts, counts)
    )
    return start + F.pmod(salt, count)


class CellIndex:
    """An index over a non-empty corpus of ``(id, vector, cell, gap)``, given its cell centres and a match rule."""

    def __init__(self, corpus: SizedFrame, centres: np.ndarray, rule: MatchRule):
        sc = corpus.frame.sparkSession.sparkContext
        sizes, radii = _sizes_and_radii(corpus.frame, len(centres))
        if sizes.max() > rows_per_tile(corpus):
            corpus = prune_duplicate_vectors(corpus, rule)
            sizes, radii = _sizes_and_radii(corpus.frame, len(centres))

        self._placed, self._rule = corpus.frame, rule
        self._lane_rows = _rows_per_block(corpus)
        tile_capacity = min(
            self._lane_rows, math.ceil(sizes.sum() / sc.defaultParallelism)
        )
        self._layout = _CellLayout(
            centres,
            radii,
            *_pack_cells_into_tiles(sizes, _spatial_order(centres), tile_capacity),
        )
        self._shared = sc.broadcast(tuple(self._layout))

    def probes_for(
        self, sample_df: DataFrame, ground_truth_df: DataFrame, recall: float
    ) -> int:
        """Return the number of cells to probe for the sampled queries to achieve the target ``recall``."""
        queries = sample_df.toArrow()
        matches = self._placed.join(
            F.broadcast(ground_truth_df), F.col("id") == F.col("match_id")
        )
        matches = matches.select("query_id", "cell").toArrow()
        if not len(matches):
            return len(self._layout.centres)
        row_by_id = dict(zip(map(str, queries["id"].to_pylist()), range(len(queries))))
        points = prepare(queries["vector"], self._rule)[
            [row_by_id[str(key)] for key in matches["query_id"].to_pylist()]
        ]
        cells = matches["cell"].to_numpy()
        cell_ranks = np.empty(len(matches))
        for batch, distances in distances_to_centres(
            points, self._layout.centres, self._rule
        ):
            cell_ranks[batch] = (
                distances <= np.take_along_axis(distances, cells[batch, None], axis=1)
            ).sum(axis=1)
        return int(np.quantile(cell_ranks, recall, method="higher"))

    def search_nearest_cells(self, queries_df: DataFrame, n_probes: int) -> DataFrame:
        """Return each query's top matches in each of its ``n_probes`` nearest cells."""
        rule, layout_bc = self._rule, self._shared

        @arrow_batch_udf("reach double, tiles array<int>")
        def route(vectors: pa.Array) -> pa.Array:
            return _route_queries(
                prepare(vectors, rule), _CellLayout(*layout_bc.value), rule, n_probes
            )

        def search(query_table: pa.Table, tile: pa.Table) -> Iterator[pa.RecordBatch]:
            return _probe_tile(query_table, tile, _CellLayout(*layout_bc.value), rule)

        routed = materialize(
            queries_df.withColumn("route", route("vector")).select(
                "id", "vector", "route.*"
            )
        )
        probes_df = routed.frame.withColumn(
            "tile", F.explode(F.col("tiles").cast("array<bigint>"))
        ).drop("tiles")

        # Salt hot tiles to limit skew: split their queries into buckets and replicate the tile to each bucket.
        bucket_counts = materialize(
            probes_df.groupBy("tile").agg(
                F.ceil(F.count("*") / rows_per_tile(routed)).alias("lanes")
            )
        )
        return search_tiles(
            skew_aware_join(probes_df, bucket_counts, ["tile"])
            .withColumn("lane", assign_bucket(F.col("lanes")))
            .drop("lanes"),
            skew_aware_join(self._entries, bucket_counts, ["tile"])
            .withColumn("lane", replicate_to_buckets(F.col("lanes")))
            .drop("lanes"),
            self._tile_total,
            bucket_counts.frame.agg(F.max("lanes")).first()[0] or 1,
            search,
        )

    def with_floors(self, queries_df: DataFrame) -> DataFrame:
        """Return ``(id, vector, floor)``, where ``floor`` is a lower bound on the query's signed match scores.

        The bound comes from the query's nearest cell. Each partition is a bucket of nearby queries that fits in a task.
        """
        rule = self._rule
        layout_bc = self._shared
        layout = self._layout
        schema = queries_df.select(
            "id", "vector", F.lit(0.0).alias("floor")
        ).schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        @arrow_batch_udf("int")
        def find_nearest_cell(vectors: pa.Array) -> pa.Array:
            task_layout = _CellLayout(*layout_bc.value)
            cells = np.empty(len(vectors), np.int32)
            for batch, distances in distances_to_centres(
                prepare(vectors, rule), task_layout.centres, rule
            ):
                cells[batch] = (
                    distances - _centre_distance_offsets(task_layout)
                ).argmin(axis=1)
            return pa.array(cells)

        def add_min_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bucket, *tile in zip(*batch.columns):
                    query_table = unpack(bucket)
                    min_scores = (
                        _home_cell_lower_bounds(query_table, unpack(*tile), rule)
                        if tile
                        else np.full(len(query_table), rule.floor)
                    )
                    yield from query_table.drop_columns("home").append_column(
                        "floor", [min_scores]
                    ).cast(arrow_schema).to_batches()

        assigned = queries_df.select(
            "id", "vector", find_nearest_cell("vector").alias("home")
        )
        assigned = materialize(assigned.withColumn("tile", self._tile_of("home")))
        tile_ids, query_counts = (
            assigned.frame.groupBy("tile").count().toArrow().columns
        )
        bucket_counts = np.zeros(self._tile_total, np.int64)
        bucket_counts[tile_ids.to_numpy()] = -(
            -query_counts.to_numpy() // self._lane_rows
        )
        if not assigned.rows:
            return assigned.frame.select(
                "id", "vector", F.lit(rule.floor).alias("floor")
            )
        bucket_id = _salted_partition_id(
            np.cumsum(bucket_counts) - bucket_counts,
            bucket_counts,
            "tile",
            F.xxhash64("tile", "id"),
        )
        buckets_df = pack_partitions(
            assigned.frame.withColumn("lane", bucket_id).drop("tile"),
            "lane",
            int(bucket_counts.sum()),
            "asked",
        ).frame
        if rule.limit is None:
            return buckets_df.select("asked").mapInArrow(add_min_scores, schema)
        home_tile = array_literal(
            np.repeat(self._stand_ins, bucket_counts).tolist(), "bigint"
        )[F.col("lane")]
        joined_df = block_nested_loop_join(
            self._tiles, buckets_df, F.col("tile") == home_tile
        )
        return joined_df.select("asked", "held").mapInArrow(add_min_scores, schema)

    def search_other_cells(self, queries_df: DataFrame) -> DataFrame:
        """Extend the search from :meth:`with_floors` to every cell where a query could score at least its ``floor``.

        The result includes each query's top matches across the whole corpus, nearest cell included, without duplicates.
        """
        rule = self._rule
        layout_bc = self._shared
        bucket_size = self._lane_rows
        schema = match_schema(queries_df, self._placed)
        arrow_schema = to_arrow_schema(schema)

        def pack_query_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Buckets are hash-partitioned, so they may slightly exceed the target size.
            for query_table in rebatch_as_tables(batches, 2 * bucket_size):
                tiles = _find_candidate_tiles(
                    query_table, _CellLayout(*layout_bc.value), rule
                )
                yield pa.record_batch(
                    {"tiles": tiles, "asked": pa.array([serialize_table(query_table)])}
                )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top_scores: dict[int, np.ndarray] = {}
            for batch in batches:
                for bucket_id, *blocks in zip(
                    batch["lane"].to_pylist(), batch["asked"], batch["held"]
                ):
                    query_table, tile = map(unpack, blocks)
                    if rule.limit is not None and bucket_id not in top_scores:
                        top_scores[bucket_id] = np.full(
                            (len(query_table), rule.limit), -np.inf
                        )
                    for matches in _search_tile(
                        query_table,
                        tile,
                        _CellLayout(*layout_bc.value),
                        rule,
                        top_scores.get(bucket_id),
                    ):
                        yield matches.cast(arrow_schema)

        buckets_df = queries_df.mapInArrow(
            pack_query_buckets, "tiles array<int>, asked binary"
        )
        buckets_df = materialize(
            buckets_df.withColumn("lane", F.monotonically_increasing_id())
        ).frame
        joined_df = block_nested_loop_join(
            self._tiles, buckets_df, F.array_contains("tiles", F.col("tile"))
        )
        return joined_df.select("lane", "asked", "held").mapInArrow(search, schema)

    @property
    def _tile_total(self) -> int:
        return int((self._layout.first_tile + self._layout.tile_count).max())

    @property
    def _entries(self) -> DataFrame:
        return self._placed.select(
            "id", "vector", "cell", "gap", self._tile_of("cell").alias("tile")
        )

    @cached_property
    def _tiles(self) -> SizedFrame:
        return pack_partitions(self._entries, "tile", self._tile_total, "held")

    @cached_property
    def _stand_ins(self) -> np.ndarray:
        """Map each tile to itself, or to a non-empty neighbour if hash partitioning a cell left it empty."""
        non_empty_tiles = np.sort(
            self._tiles.frame.select("tile").toArrow()["tile"].to_numpy()
        )
        return non_empty_tiles.take(
            np.searchsorted(non_empty_tiles, np.arange(self._tile_total)), mode="clip"
        )

    def _tile_of(self, cell_col: str) -> Column:
        return _salted_partition_id(
            self._layout.first_tile, self._layout.tile_count, cell_col, F.xxhash64("id")
        )
