"""Mean pooling of word, purchased item and encoder token vectors."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfkin.arrays import (
    to_contiguous_array,
    flatten,
    index_in,
    to_matrix,
    to_vectors,
)
from shelfkin.functions.binding import optimization_barrier
from shelfkin.functions.text import tally
from shelfkin.functions.vectors import array_literal, divide, vector_sum
from shelfkin.operators.baskets import sum_item_vectors, vector_blocks
from shelfkin.operators.joins import (
    skew_aware_join,
    partial_broadcast_join,
    measured_join,
)
from shelfkin.operators.rows import hash128
from shelfkin.runtime import (
    SizedFrame,
    arrow_batch_udf,
    materialize,
    measure,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

UNKNOWN_WORD = "unk"
# Spark codegen is only efficient for moderately wide aggregates, so vectors are summed in slices up to this width.
SLICE_WIDTH = 36
TOKENS_PER_CHUNK = 512


class WordVectors:
    """Embeds token lists using a ``(word, vector)`` table with unique words and vectors of equal dimension."""

    def __init__(self, table: DataFrame | SizedFrame, dimension: int | None = None):
        """``table`` should be stored or materialized. ``dimension`` is required only if the table may be empty."""
        embeddings = table.select("word", "vector")
        self.table = (
            embeddings if isinstance(embeddings, SizedFrame) else measure(embeddings)
        )
        self._dimension = dimension

    @property
    def dimension(self) -> int:
        if self._dimension is None:
            self._dimension = get_vector_dimension(self.table.frame)
        return self._dimension

    @cached_property
    def _shared(self) -> Broadcast:
        table = self.table.frame.toArrow().sort_by("word")
        matrix = (
            to_matrix(table["vector"]) if len(table) else np.zeros((0, self.dimension))
        )
        return self.table.frame.sparkSession.sparkContext.broadcast(
            (to_contiguous_array(table["word"]), matrix.T.copy())
        )

    def embed(
        self,
        rows: DataFrame,
        tokens: str,
        *,
        fallback_word: str | None = None,
        count_unknown: bool = False,
    ) -> DataFrame:
        """Add ``known_tokens``, the number of in-vocabulary tokens, and ``vector``, the mean of their vectors.

        Every occurrence of a token counts. With ``count_unknown``, the sum is divided by the total token count.
        A row with no in-vocabulary tokens gets the vector of ``fallback_word``, or zeros if there is none.

        A small embedding table is broadcast to avoid a shuffle; a large one is joined on the word.
        """
        if not self.table.broadcastable:
            return self._embed_by_join(rows, tokens, fallback_word, count_unknown)
        broadcast_embeddings = self._shared

        @arrow_batch_udf("known_tokens int, vector array<double>")
        def mean_pool(token_lists: pa.Array) -> pa.Array:
            return _mean_pool_batch(
                token_lists, *broadcast_embeddings.value, fallback_word, count_unknown
            )

        pooled = rows.withColumn(tokens, optimization_barrier(tokens)).withColumn(
            "_pooled", mean_pool(tokens)
        )
        return pooled.select("*", "_pooled.*").drop("_pooled")

    def _embed_by_join(
        self,
        rows: DataFrame,
        tokens: str,
        fallback_word: str | None,
        count_unknown: bool,
    ) -> DataFrame:
        """Pool each distinct token list once. Vectors of frequent words are summed map-side, before the shuffle."""
        keyed = rows.withColumn("_list", hash128(tokens))
        distinct_lists = materialize(
            keyed.select("_list", tally(tokens).alias("terms")).dropDuplicates(
                ["_list"]
            )
        ).frame
        counts = distinct_lists.select("_list", F.inline("terms")).withColumnRenamed(
            "term", "word"
        )
        used_embeddings = materialize(
            measured_join(
                counts.groupBy("word").agg(F.count("*").alias("lists")),
                self.table,
                ["word"],
            )
        )
        sums = sum_vectors(
            partial_broadcast_join(counts, used_embeddings, "word", "lists"),
            ["_list"],
            self.dimension,
        )
        sums = sums.select(
            "_list", F.col("known").alias("_known"), F.col("vector").alias("_sum")
        )
        fallback_row = (
            fallback_word is not None
            and self.table.frame.where(F.col("word") == fallback_word).first()
        )
        fallback_vector = array_literal(
            fallback_row.vector if fallback_row else [0.0] * self.dimension
        )
        mean = divide("_sum", F.size(tokens) if count_unknown else "_known")
        return (
            skew_aware_join(keyed, sums, ["_list"], "left")
            .withColumn("known_tokens", F.coalesce("_known", F.lit(0)).cast("int"))
            .withColumn("vector", F.coalesce(mean, fallback_vector))
            .drop("_list", "_known", "_sum")
        )


def _mean_pool_batch(
    token_lists: pa.Array,
    vocabulary: pa.Array,
    embeddings: np.ndarray,
    fallback_word: str | None,
    count_unknown: bool,
) -> pa.Array:
    """Mean-pool one batch of token lists. ``embeddings`` has one row per dimension and one column per word."""
    batch_size = len(token_lists)
    all_row_ids, tokens = flatten(token_lists)
    word_ids = index_in(tokens, vocabulary)
    # Sum in vocabulary order so the result is bitwise identical for any ordering of the same tokens.
    row_ids, word_ids = np.divmod(
        np.sort((all_row_ids * len(vocabulary) + word_ids)[word_ids >= 0]),
        max(len(vocabulary), 1),
    )
    sums = np.zeros((len(embeddings), batch_size))
    for i, component in enumerate(embeddings):
        sums[i] = np.bincount(row_ids, component[word_ids], batch_size)

    known_counts = np.bincount(row_ids, minlength=batch_size)
    means = (
        sums
        / np.maximum(
            (
                np.bincount(all_row_ids, minlength=batch_size)
                if count_unknown
                else known_counts
            ),
            1,
        )
    ).T
    if (
        fallback_word is not None
        and (fallback_id := vocabulary.index(fallback_word).as_py()) >= 0
    ):
        means[known_counts == 0] = embeddings[:, fallback_id]
    return pa.StructArray.from_arrays(
        [pa.array(known_counts, pa.int32()), to_vectors(means)],
        ["known_tokens", "vector"],
    )


def get_vector_dimension(rows: DataFrame, vector_col: str = "vector") -> int:
    """Return the dimension of the vectors in ``vector_col``, or 0 if it has no non-null vectors."""
    row = rows.where(F.isnotnull(vector_col)).select(F.size(vector_col)).first()
    return row[0] if row else 0


def sum_vectors(rows: DataFrame, keys: Sequence[str], dimension: int) -> DataFrame:
    """Sum ``count``, ``known`` (the counts of rows with a vector) and the count-weighted ``vector`` for each key.

    Spark partially aggregates these sums before the shuffle, so a key may have any number of rows.
    """
    width = (
        math.ceil(dimension / math.ceil(dimension / SLICE_WIDTH)) if dimension else 1
    )
    sums_sql = ", ".join(
        f"sum(coalesce(double(get(vector, _start + {i})), 0) * `count`)"
        for i in range(width)
    )
    counts = {
        "count": F.col("count"),
        "known": F.when(F.isnotnull("vector"), F.col("count")).otherwise(0),
    }
    agg_exprs = [F.sum(value).alias(name) for name, value in counts.items()] + [
        F.expr(f"array({sums_sql})").alias("vector")
    ]
    if width >= dimension:
        return rows.withColumn("_start", F.lit(0)).groupBy(*keys).agg(*agg_exprs)

    slice_starts = F.explode(array_literal(range(0, dimension, width), "int"))
    slice_sums = (
        rows.withColumn("_start", slice_starts).groupBy(*keys, "_start").agg(*agg_exprs)
    )
    full_vector = F.slice(
        F.flatten(F.sort_array(F.collect_list(F.struct("_start", "vector")))["vector"]),
        1,
        dimension,
    )
    return slice_sums.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in counts), full_vector.alias("vector")
    )


class ItemVectors:
    """An embedding table with an item column and ``vector``. Vector blocks are built lazily and cached across calls."""

    def __init__(self, table: DataFrame | SizedFrame, item_col: str):
        self._table = materialize(table.select(item_col, "vector"))
        self._item = item_col
        self._dimension = get_vector_dimension(self._table.frame)
        self._blocks: dict[DataType, SizedFrame] = {}

    def means(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Average the item vectors for each key. See :func:`mean_item_vectors`."""
        table = self._table
        item_col = self._item
        dimension = self._dimension
        item_counts = rows.groupBy(*keys, item_col).count()
        if table.broadcastable or not dimension:
            sums = sum_vectors(
                skew_aware_join(item_counts, table, [item_col], "left"), keys, dimension
            )
        else:
            item_type = item_counts.select(item_col).schema[0].dataType
            if item_type not in self._blocks:
                self._blocks[item_type] = vector_blocks(
                    table, item_col, item_type, dimension
                )
            sums = sum_item_vectors(
                item_counts, keys, item_col, self._blocks[item_type], dimension
            )
        mean = F.when(F.col("known") > 0, divide("vector", "known")).alias("vector")
        return sums.select(
            *keys,
            F.col("count").alias("items"),
            F.col("known").alias("known_items"),
            mean,
        )


def mean_item_vectors(
    rows: DataFrame,
    keys: Sequence[str],
    item_col: str,
    item_vectors: DataFrame | SizedFrame,
) -> DataFrame:
    """Average the vectors of the items in each key's rows.

    ``item_vectors`` has the columns ``item_col`` and ``vector``. The result has ``items``, ``known_items`` and
    ``vector``, which is null if no item has a vector.
    """
    return ItemVectors(item_vectors, item_col).means(rows, keys)


def get_first_token_states(
    states: DataFrame, key: str, position_col: str, state_col: str
) -> DataFrame:
    """Return each document's encoder state at its lowest token position, as ``first_vector``."""
    return states.groupBy(key).agg(
        F.min_by(state_col, position_col).alias("first_vector")
    )


def pool_states(
    states: DataFrame, key: str, position_col: str, state_col: str
) -> DataFrame:
    """Pool per-token encoder states into ``token_count``, ``first_vector`` and ``mean_vector`` per document.

    Duplicate rows count once, and special tokens are included in the mean.
    """
    dimension = get_vector_dimension(states, state_col)
    entry = F.struct(position_col, F.col(state_col).alias("state"))
    # Collect tokens in bounded chunks to deduplicate them, leaving one row per chunk for the final aggregation.
    chunk_id = F.floor(F.col(position_col) / TOKENS_PER_CHUNK)
    chunks = states.groupBy(key, chunk_id).agg(F.collect_set(entry).alias("entries"))
    state_sum = vector_sum(F.sort_array("entries")["state"])
    chunk_sums = chunks.select(
        key, F.size("entries"), F.array_min("entries"), state_sum
    ).toDF(key, "tokens", "first", "total")
    means_sql = ", ".join(f"sum(total[{i}]) / sum(tokens)" for i in range(dimension))
    return chunk_sums.groupBy(key).agg(
        F.sum("tokens").cast("int").alias("token_count"),
        F.min("first")["state"].alias("first_vector"),
        F.expr(f"array({means_sql})").cast("array<double>").alias("mean_vector"),
    )
