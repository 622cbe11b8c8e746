"""Broadcast and tiling strategies that split a similarity search into tasks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfkin.arrays import to_contiguous_array
from shelfkin.runtime import TILE_ROWS, SizedFrame, pickle_module_by_value
from shelfkin.search.blocks import (
    VALUES_PER_BATCH,
    CorpusBlock,
    rows_per_chunk,
    prepare,
    search_in_chunks,
)
from shelfkin.search.rules import MatchRule, match_schema

pickle_module_by_value(__name__)

# When the average row exceeds this size, tiles hold proportionally fewer rows.
NOMINAL_ROW_BYTES = 2048
MAX_TILE_TASKS = 100_000

TileSearch = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]


def _search_all(
    queries: pa.Table, corpus: pa.Table | pa.RecordBatch, rule: MatchRule
) -> Iterator[pa.RecordBatch]:
    block = CorpusBlock(corpus["id"], corpus["vector"], rule)
    return block.search(
        to_contiguous_array(queries["id"]), prepare(queries["vector"], rule)
    )


def search_broadcast_corpus(
    queries: DataFrame, broadcast_corpus: Broadcast, rule: MatchRule, schema: StructType
) -> DataFrame:
    """Search a broadcast corpus without a shuffle. The corpus must be a size-checked Arrow table sorted by id."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            corpus = broadcast_corpus.value
            if len(corpus) <= rows_per_chunk(corpus, rule):
                block = block or CorpusBlock(corpus["id"], corpus["vector"], rule)
                yield from block.search(batch["id"], prepare(batch["vector"], rule))
                continue
            slice_size = VALUES_PER_BATCH // rule.limit + 1
            for query_slice in (
                batch.slice(start, slice_size)
                for start in range(0, len(batch), slice_size)
            ):
                yield search_in_chunks(
                    query_slice["id"],
                    prepare(query_slice["vector"], rule),
                    corpus,
                    rule,
                )

    return queries.mapInArrow(search_partition, schema)


def search_broadcast_queries(
    queries: DataFrame, corpus: DataFrame, rule: MatchRule
) -> DataFrame:
    """Broadcast a small set of queries and return their top matches within each batch of the corpus."""
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_all(broadcast_queries.value, batch, rule)

    return corpus.mapInArrow(search_partition, match_schema(queries, corpus))


def rows_per_tile(side: SizedFrame) -> int:
    target_rows = TILE_ROWS.of(side.frame.sparkSession)
    return max(
        1,
        min(
            target_rows,
            target_rows * NOMINAL_ROW_BYTES * side.rows // max(side.bytes, 1),
        ),
    )


def assign_bucket(num_buckets: Column) -> Column:
    """Hash each row's id into one of ``num_buckets`` buckets (corpus tiles or query lanes)."""
    return F.pmod(F.xxhash64("id"), num_buckets)


def replicate_to_buckets(num_buckets: Column) -> Column:
    """Replicate each row to all ``num_buckets`` buckets (corpus tiles or query lanes)."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), num_buckets - 1))


def search_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    num_tiles: int,
    num_lanes: int,
    search_fn: TileSearch,
) -> DataFrame:
    """Apply ``search_fn`` to the query and corpus rows of each ``(tile, lane)`` group. Both indices are zero-based."""
    # An id may contain a null struct, whose fields Arrow also treats as null.
    schema = match_schema(queries, corpus).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        query_rows, corpus_rows = (
            pc.drop_null(group[side]) for side in ("query", "entry")
        )
        if len(query_rows) and len(corpus_rows):
            matches = search_fn(
                pa.Table.from_struct_array(query_rows),
                pa.Table.from_struct_array(corpus_rows),
            )
            # Timestamps nested in an id carry the session time zone on input, but the output schema requires UTC.
            yield from (batch.cast(arrow_schema) for batch in matches)

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "tile", "lane", F.struct(*df.drop("tile", "lane").columns).alias(name)
        )

    combined = pack_as_struct(queries, "query").unionByName(
        pack_as_struct(corpus, "entry"), allowMissingColumns=True
    )
    # An explicit partition count stops Spark from coalescing partitions that are small but compute-intensive.
    num_tasks = min(num_tiles * num_lanes, MAX_TILE_TASKS)
    with_task_id = combined.withColumn(
        "task", ((F.col("tile") * num_lanes + F.col("lane")) % num_tasks).cast("int")
    )
    grouped = with_task_id.repartitionById(num_tasks, "task").groupBy(
        "task", "tile", "lane"
    )
    return grouped.applyInArrow(search_group, schema)


def search_grid(queries: SizedFrame, corpus: SizedFrame, rule: MatchRule) -> DataFrame:
    """Search every query lane against every corpus tile, for rules that do not allow candidate pruning."""
    num_lanes, num_tiles = (
        max(1, math.ceil(side.rows / rows_per_tile(side))) for side in (queries, corpus)
    )
    return search_tiles(
        queries.frame.withColumn("lane", assign_bucket(F.lit(num_lanes))).withColumn(
            "tile", replicate_to_buckets(F.lit(num_tiles))
        ),
        corpus.frame.withColumn("tile", assign_bucket(F.lit(num_tiles))).withColumn(
            "lane", replicate_to_buckets(F.lit(num_lanes))
        ),
        num_tiles,
        num_lanes,
        lambda query_rows, corpus_rows: _search_all(query_rows, corpus_rows, rule),
    )
