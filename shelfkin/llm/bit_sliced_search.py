"""Exact top-k inner product search on a bit-sliced index (O'Neil and Quass, 1997; Rinfret et al., 2001).

Each block of rows stores one bitmap per dimension and bit position. A query's scores for all rows in a block are
computed with bitmap operations and are also bit-sliced. The top-k rows are then selected by scanning from the most
significant bit, and only their scores are decoded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import flatten
from shelfkin.functions.vectors import is_finite
from shelfkin.llm.documents import materialize_shared
from shelfkin.operators.ordering import top_n_per_group
from shelfkin.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Approximate number of vector components per index block or query block.
BLOCK_VALUES = 1 << 19
# Dimensions per group. Each group's subset sums are precomputed once per block and reused across queries.
GROUP_DIMENSIONS = 8
# Score queries in batches of this size so that their bitmaps stay in the CPU cache.
QUERY_BATCH_SIZE = 32

BitSlices = list[np.ndarray]
"""Unsigned integers as bitmaps, least significant bit first. The last axis indexes words of 64 rows each."""
_EMPTY_BITMAP = np.uint64(0)


@dataclass(frozen=True)
class BitSlicedIndex:
    """A bit-sliced index of integer vectors. ``blocks`` is a regular DataFrame with one row per block."""

    blocks: DataFrame
    block_count: int
    dimension: int
    scale: float

    def search(
        self,
        queries: DataFrame,
        limit: int,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return up to ``limit`` top matches per query by inner product, as ``(query_id, rank, key, score)``.

        Ties are broken by ascending id, and the row with the query's own id is excluded. Queries are preprocessed
        like the vectors in :func:`build_index`. Scores are clamped to the range of a long.
        """
        if limit < 1:
            raise ValueError(f"The limit must be positive, not {limit}")
        query_vectors = _quantize_vectors(queries, key, vector, self.scale)
        dimension = self.dimension
        batch_count = query_vectors.count() * dimension // BLOCK_VALUES + 1

        def encode_queries(
            ids: np.ndarray, matrix: np.ndarray
        ) -> dict[str, np.ndarray]:
            return {"query_ids": ids, "weights": matrix}

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    tile = [
                        np.frombuffer(column[row].as_py(), np.int64)
                        for column in batch.columns
                    ]
                    yield _search_block(*tile, dimension, limit)

        def explode_range(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        batches = _pack_vector_blocks(
            query_vectors,
            batch_count,
            dimension,
            encode_queries,
            "query_ids binary, weights binary",
        )
        batches = batches.withColumnRenamed("block", "batch").withColumn(
            "block", explode_range(self.block_count)
        )
        blocks = self.blocks.withColumn("batch", explode_range(batch_count))
        tiles = blocks.join(batches.hint("merge"), ["block", "batch"])
        candidates = tiles.select(
            "ids", "lowest", "slices", "query_ids", "weights"
        ).mapInArrow(search_tiles, "query_id bigint, id bigint, score bigint")
        ranked = top_n_per_group(
            candidates, ["query_id"], [F.desc("score"), "id"], limit, "rank"
        )
        return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def build_index(
    rows: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: float = 1024,
) -> BitSlicedIndex:
    """Build an index, quantizing each component ``x`` to ``floor(scale * x)`` clamped to the range of a long.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored, and an empty
    index returns no matches.
    """
    vectors = _quantize_vectors(rows, key, vector, scale)
    count, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimension = GROUP_DIMENSIONS * math.ceil((max_length or 1) / GROUP_DIMENSIONS)
    block_count = max(
        count * dimension // BLOCK_VALUES + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = _pack_vector_blocks(
        vectors,
        block_count,
        dimension,
        _bit_slice_block,
        "ids binary, lowest binary, slices binary",
    )
    return BitSlicedIndex(
        materialize_shared(blocks).frame, block_count, dimension, scale
    )


def _quantize_vectors(
    rows: DataFrame, key: str, vector: str, scale: float
) -> DataFrame:
    valid_rows = rows.where(F.isnotnull(key) & F.forall(vector, is_finite))
    quantized = F.transform(vector, lambda value: F.floor(value.cast("double") * scale))
    return valid_rows.select(
        F.col(key).cast("bigint").alias("id"), quantized.alias("vector")
    )


def _pack_vector_blocks(
    vectors: DataFrame, count: int, dimension: int, encode: Callable, schema: str
) -> DataFrame:
    """Hash-partition vectors into blocks, serializing ``encode(sorted_ids, matrix)`` as one row per block."""

    def serialize_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        rows, values = flatten(block["vector"])
        matrix = np.zeros((len(block), dimension), np.int64)
        matrix[
            np.arange(dimension) < np.bincount(rows, minlength=len(block))[:, None]
        ] = values.to_numpy()
        arrays = encode(block["id"].to_numpy(), matrix)
        return pa.table(
            {
                "block": block["block"][:1],
                **{name: [array.tobytes()] for name, array in arrays.items()},
            }
        )

    deduplicated = vectors.groupBy("id").agg(
        F.slice(F.max("vector"), 1, dimension).alias("vector")
    )
    deduplicated = deduplicated.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    )
    return deduplicated.groupBy("block").applyInArrow(
        serialize_block, f"block int, {schema}"
    )


def _pack_bitmaps(mask: np.ndarray) -> np.ndarray:
    padding = [(0, 0)] * (mask.ndim - 1) + [(0, -mask.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(mask, padding), axis=-1, bitorder="little")
    ).view("<u8")


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _bit_slice_block(ids: np.ndarray, matrix: np.ndarray) -> dict[str, np.ndarray]:
    """Bit-slice values as offsets from the block's per-dimension minimum, so no sign bit is needed."""
    lowest = matrix.min(axis=0)
    offsets = (matrix - lowest).view(np.uint64).T
    bits = range(max(int(offsets.max()).bit_length(), 1))
    return {
        "ids": ids,
        "lowest": lowest,
        "slices": np.array([_pack_bitmaps(offsets >> bit & 1 == 1) for bit in bits]),
    }


def _add_bit_slices(left: BitSlices, right: BitSlices) -> BitSlices:
    """Add bit-sliced integers row-wise, using one full adder per bit position."""
    total, carry = [], _EMPTY_BITMAP
    for left_bitmap, right_bitmap in zip_longest(left, right, fillvalue=_EMPTY_BITMAP):
        partial_sum = left_bitmap ^ right_bitmap
        total.append(partial_sum ^ carry)
        carry = left_bitmap & right_bitmap | partial_sum & carry
    return [*total, carry] if carry.any() else total


def _subset_sums(slices: np.ndarray) -> BitSlices:
    """Compute the attribute sum for every subset of each dimension group, indexed by the subset's bitmask."""
    sums = [np.zeros_like(slices[0, ::GROUP_DIMENSIONS, None])]
    for dim in range(GROUP_DIMENSIONS):
        new_sums = _add_bit_slices(sums, list(slices[:, dim::GROUP_DIMENSIONS, None]))
        sums = [
            np.concatenate(pair, axis=1)
            for pair in zip_longest(sums, new_sums, fillvalue=np.zeros_like(sums[0]))
        ]
    return sums


def _sum_selected_attributes(
    subset_sums: BitSlices, selection_mask: np.ndarray
) -> BitSlices:
    """Sum the attributes selected by ``selection_mask`` for each query."""
    subsets = np.packbits(selection_mask, axis=1, bitorder="little").T
    terms = [
        bitmap[np.arange(len(subsets))[:, None], subsets] for bitmap in subset_sums
    ]
    while (count := len(terms[0])) > 1:
        if count % 2:
            terms = [
                np.concatenate([bitmap, np.zeros_like(bitmap[:1])]) for bitmap in terms
            ]
        terms = _add_bit_slices(
            [bitmap[::2] for bitmap in terms], [bitmap[1::2] for bitmap in terms]
        )
    return [bitmap[0] for bitmap in terms]


def _weighted_sums(
    subset_sums: BitSlices, weights: np.ndarray
) -> tuple[BitSlices, int]:
    """Return each query's weighted sums, computed by shift-and-add, and the constant bias to subtract from them.

    Weights use two's complement. The sign bit has a negative place value, so its sum is bitwise inverted.
    """
    sign_bit = int(np.where(weights < 0, ~weights, weights).max()).bit_length()
    total = [~bitmap for bitmap in _sum_selected_attributes(subset_sums, weights < 0)]
    bias = ((1 << len(total)) - 1) << sign_bit
    for bit in reversed(range(sign_bit)):
        total = _add_bit_slices(
            [_EMPTY_BITMAP, *total],
            _sum_selected_attributes(subset_sums, weights >> bit & 1 == 1),
        )
    return total, bias


def _top_k_mask(total: BitSlices, tied: np.ndarray, limit: int) -> np.ndarray:
    """Return a mask of each query's top ``limit`` rows among the ``tied`` candidates, breaking ties by position."""
    selected = np.zeros_like(tied)
    for bitmap in reversed(total):
        tentative = selected | tied & bitmap
        exceeds_limit = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > limit
        selected = np.where(exceeds_limit, selected, tentative)
        tied = tied & np.where(exceeds_limit, bitmap, ~bitmap)
    selected = _unpack_bitmaps(selected)
    tied = _unpack_bitmaps(tied)
    return selected | tied & (
        np.cumsum(tied, axis=1) <= limit - selected.sum(axis=1, keepdims=True)
    )


def _search_block(
    ids: np.ndarray,
    lowest: np.ndarray,
    slices: np.ndarray,
    query_ids: np.ndarray,
    weights: np.ndarray,
    dimension: int,
    limit: int,
) -> pa.RecordBatch:
    subset_sums = _subset_sums(
        slices.view(np.uint64).reshape(-1, dimension, math.ceil(len(ids) / 64))
    )
    results = []
    for start in range(0, len(query_ids), QUERY_BATCH_SIZE):
        batch_query_ids, batch_weights = (
            array[start : start + QUERY_BATCH_SIZE]
            for array in (query_ids, weights.reshape(-1, dimension))
        )
        total, bias = _weighted_sums(subset_sums, batch_weights)
        query_idx, row_idx = np.nonzero(
            _top_k_mask(total, _pack_bitmaps(ids != batch_query_ids[:, None]), limit)
        )

        scores = (batch_weights.astype(object) @ lowest.astype(object) - bias)[
            query_idx
        ]
        for bit, bitmap in enumerate(total):
            scores += (
                bitmap[query_idx, row_idx >> 6].view(np.int64) >> (row_idx & 63) & 1
            ).astype(object) << bit
        scores = np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
        results.append(
            pa.record_batch(
                {
                    "query_id": batch_query_ids[query_idx],
                    "id": ids[row_idx],
                    "score": scores,
                }
            )
        )
    return pa.concat_batches(results)
