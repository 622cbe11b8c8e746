"""Cluster similar items using hash buckets and exact verification, without materializing candidate pairs.

1. Items with the same digest are exact duplicates, and only the lowest node among them is processed further.
2. Buckets with the same lowest member form a *pool*. An item's content is shuffled once to each of its pools,
   regardless of how many buckets it shares there.
3. A task compares items that share a bucket within a *tile* of bounded size, and returns only a spanning forest.
   Most pools fit in one tile. An oversized pool is hash-partitioned into tiles twice with different salts, which
   connects a cluster of near-duplicates with work linear in its size.
4. Members of an oversized pool that remain outside its largest component are *unmatched*. Unless pruned by an exact
   bound, they are compared with all other members, block by block, so every edge that could merge two components
   is tested.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import flatten
from shelfkin.llm.batches import row_spans, sliced_arrow_udf
from shelfkin.llm.buckets import find_bucket_collisions
from shelfkin.llm.documents import materialize_shared
from shelfkin.operators.components import connected_components
from shelfkin.operators.joins import (
    skew_aware_join,
    measured_join,
    selective_join,
    choose_shuffle_hint,
)
from shelfkin.runtime import Setting, SizedFrame, measure, pickle_module_by_value

pickle_module_by_value(__name__)

# Approximate number of short items per block. Blocks of long items hold fewer. A tile is one or two blocks.
BLOCK_ITEMS = Setting("spark.shelfkin.blockItems", 512)
# An item takes one extra slot in its block per this many bytes.
ITEM_BYTES = 8192

Matcher = Callable[[int, list[int]], Iterable[int]]
"""Given a member's index and candidate indices within a tile, return the candidates similar to that member."""
CandidatePruner = Callable[[DataFrame], DataFrame]
"""Given ``(node, content)`` rows, return nodes that cannot be similar to any other node in the input."""


class PairVerifier:
    """Exact check for whether two items that share a bucket are linked. Runs on executors."""

    def prepare(self, contents: pa.Array) -> Sequence:
        """Convert a batch of contents to the representation used for comparison."""
        raise NotImplementedError

    def matcher(self, tile: Sequence) -> Matcher:
        """Build a matcher for the prepared members of one tile."""
        raise NotImplementedError


def find_duplicate_roots(
    items: SizedFrame,
    read_contents: Callable[[DataFrame], DataFrame],
    verifier: PairVerifier,
    pruner: CandidatePruner | None = None,
) -> DataFrame:
    """Return ``(node, root)``, mapping each non-root node to the lowest node in its connected component.

    Components are formed by exact duplicates and verified links.

    ``items`` has ``node``, a flat struct; ``digest``, which is null for items that are never linked; ``size`` in
    bytes; and ``keys``, the item's bucket in each hash table. ``read_contents`` is called once, with the nodes that
    share a bucket with another node, and returns their ``(node, content)``.
    """
    digests = items.select("node", "digest").where(F.isnotnull("digest"))
    groups = digests.frame.groupBy("digest").agg(
        F.min("node").alias("original"), F.count("*").alias("count")
    )
    with_originals = skew_aware_join(
        digests, materialize_shared(groups.where("count > 1").drop("count")), ["digest"]
    )
    duplicates = materialize_shared(
        with_originals.where("node != original").select("node", "original").distinct()
    )

    members = _assign_pools(
        selective_join(items.frame, duplicates.select("node"), ["node"], "left_anti"),
        items,
    )
    components = _find_components(
        members,
        materialize_shared(read_contents(members.frame.select("node"))).frame,
        verifier,
        pruner,
    )
    with_roots = skew_aware_join(
        duplicates,
        measure(components).renamed("original", "root"),
        ["original"],
        "left",
    )
    return with_roots.select(
        "node", F.coalesce("root", "original").alias("root")
    ).union(components)


def _assign_pools(unique_items: DataFrame, items: SizedFrame) -> SizedFrame:
    """Return ``(pool, node, load, buckets)``: each item's shared buckets per pool and the fraction of a block it uses.

    Hash table entries are numerous, so they carry only a short hash of their node (``label``). If two nodes have the
    same label, both are assigned to tiles and compared.
    """
    label = F.xxhash64("node").alias("label")
    collisions = find_bucket_collisions(
        unique_items.select(label, "keys"), items.rows
    ).groupBy(F.col("lowest").alias("pool"), "label")
    pools = materialize_shared(collisions.agg(F.collect_set("bucket").alias("buckets")))
    load = (1 + F.col("size") / ITEM_BYTES) / BLOCK_ITEMS.of(unique_items.sparkSession)
    members = selective_join(
        items.frame.select("node", label, load.alias("load")), pools, ["label"]
    )
    return materialize_shared(members.drop("label").distinct())


def _blocks(load: Column, count: Column) -> Column:
    """Return the number of blocks for ``count`` members, capped so even the largest items go about two to a block."""
    return F.ceil(F.least(load, count / 2))


def _block_id(num_blocks: Column | str, salt: int) -> Column:
    return F.pmod(F.xxhash64("node", "pool", F.lit(salt)), num_blocks)


def _tile_assignment(row: Column, column: Column, side: Column) -> Column:
    """Build a tile assignment struct. Members are compared with those whose side is the negative of their own."""
    return F.struct(
        row.alias("row"), column.alias("column"), side.cast("int").alias("side")
    )


def _find_components(
    members: SizedFrame,
    contents: DataFrame,
    verifier: PairVerifier,
    pruner: CandidatePruner | None,
) -> DataFrame:
    def find_links(assigned: DataFrame) -> DataFrame:
        return _confirmed_links(
            contents.join(assigned.hint(choose_shuffle_hint(members)), "node"), verifier
        )

    pools = members.frame.groupBy("pool").agg(
        _blocks(F.sum("load"), F.count("*")).alias("blocks")
    )
    oversized_pools = materialize_shared(pools.where("blocks > 1"))
    salted_tiles = [
        _tile_assignment(
            F.lit(salt), _block_id(F.coalesce("blocks", F.lit(1)), salt), F.lit(0)
        )
        for salt in (0, 1)
    ]
    assignments = F.when(F.isnull("blocks"), F.array(salted_tiles[0])).otherwise(
        F.array(*salted_tiles)
    )
    tiled_members = skew_aware_join(
        members, oversized_pools, ["pool"], "left"
    ).withColumn("seats", assignments)
    components = connected_components(find_links(tiled_members), "node", "root")
    if not oversized_pools.rows:
        return components

    pool_members = measured_join(
        skew_aware_join(members, oversized_pools, ["pool"], "left_semi"),
        measure(components),
        ["node"],
        "left",
    )
    pool_members = materialize_shared(
        pool_members.withColumn("root", F.coalesce("root", "node"))
    )
    unresolved = materialize_shared(_assign_unmatched_to_tiles(pool_members))
    if unresolved.rows and pruner:
        pruned_nodes = materialize_shared(
            pruner(
                selective_join(
                    contents, unresolved.select("node"), ["node"], "left_semi"
                )
            )
        )
        unresolved = materialize_shared(
            _assign_unmatched_to_tiles(
                materialize_shared(
                    measured_join(
                        pool_members.frame, pruned_nodes, ["node"], "left_anti"
                    )
                )
            )
        )
    if not unresolved.rows:
        return components
    return connected_components(
        components.union(find_links(unresolved.frame)), "node", "root"
    )


def _assign_unmatched_to_tiles(pool_members: SizedFrame) -> DataFrame:
    """Assign tiles in multi-component pools so that each unmatched member is paired once with every other member."""
    components = pool_members.frame.groupBy("pool", "root").agg(
        F.count("*").alias("count"), F.sum("load").alias("load")
    )
    largest = F.max(F.struct("count", "root", "load"))
    pools = components.groupBy("pool").agg(
        largest["root"].alias("core"),
        _blocks(largest["load"], largest["count"]).alias("core_blocks"),
        _blocks(
            F.sum("load") - largest["load"], F.sum("count") - largest["count"]
        ).alias("stray_blocks"),
    )
    members = skew_aware_join(
        pool_members, materialize_shared(pools.where("stray_blocks > 0")), ["pool"]
    )

    is_unmatched = F.col("root") != F.col("core")
    num_unmatched_blocks = F.col("stray_blocks")
    block = F.col("block")
    block_id = F.when(is_unmatched, _block_id(num_unmatched_blocks, 2)).otherwise(
        num_unmatched_blocks + _block_id("core_blocks", 2)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        num_unmatched_blocks
        + F.when(is_unmatched, F.col("core_blocks")).otherwise(0)
        - 1,
    )
    assignments = F.transform(
        paired_blocks,
        lambda other: _tile_assignment(
            F.least(block, other), F.greatest(block, other), F.signum(block - other)
        ),
    )
    return members.withColumn("block", block_id).select(
        "pool", "node", "buckets", assignments.alias("seats")
    )


def _confirmed_links(tiled_members: DataFrame, verifier: PairVerifier) -> DataFrame:
    """Return ``(node, root)`` edges that form a star for each component of verified links within each tile."""

    @sliced_arrow_udf("array<int>", sizes=_tile_bytes)
    def compute_tile_roots(tiles: pa.Array) -> pa.Array:
        tile_indices, members = flatten(tiles)
        prepared = verifier.prepare(members.field("content"))
        sides, (member_indices, keys) = members.field(
            "side"
        ).to_numpy().tolist(), flatten(members.field("buckets"))
        keys = keys.to_numpy().tolist()
        buckets = [keys[span] for span in row_spans(member_indices, len(members))]
        spans = row_spans(tile_indices, len(tiles))
        roots = [
            _find_tile_roots(
                buckets[tile], sides[tile], verifier.matcher(prepared[tile])
            )
            for tile in spans
        ]
        return pa.array(roots, pa.list_(pa.int32()))

    exploded = tiled_members.select(
        "pool", "node", "buckets", "content", F.inline("seats")
    )
    member = F.struct("node", "side", "buckets", "content")
    tiles = exploded.groupBy("pool", "row", "column").agg(
        F.collect_set(member).alias("members")
    )
    with_roots = tiles.select(
        F.col("members.node").alias("nodes"),
        compute_tile_roots("members").alias("leaders"),
    )
    edges = F.zip_with(
        "nodes",
        "leaders",
        lambda node, root_index: F.struct(node, F.get("nodes", root_index)),
    )
    return with_roots.select(F.inline(edges)).toDF("node", "root")


def _tile_bytes(tiles: pa.Array) -> pa.Array:
    tile_indices, members = flatten(tiles)
    return pa.array(
        np.bincount(
            tile_indices, pc.binary_length(members.field("content")), len(tiles)
        ).astype(np.int64)
    )


def _find_tile_roots(
    buckets: list[list[int]], sides: list[int], matcher: Matcher
) -> list[int]:
    """Return the lowest index in each tile member's component. Connected members are not compared again."""
    unvisited = defaultdict(set)
    for member, member_buckets in enumerate(buckets):
        for bucket in member_buckets:
            unvisited[bucket, sides[member]].add(member)
    roots = [None] * len(buckets)

    def visit(member: int, root: int) -> int:
        roots[member] = root
        for bucket in buckets[member]:
            unvisited[bucket, sides[member]].discard(member)
        return member

    for root in range(len(buckets)):
        frontier = [visit(root, root)] if roots[root] is None else []
        while frontier:
            member = frontier.pop()
            if candidates := set().union(
                *(unvisited[bucket, -sides[member]] for bucket in buckets[member])
            ):
                frontier.extend(
                    visit(neighbor, root)
                    for neighbor in matcher(member, list(candidates))
                )
    return roots
