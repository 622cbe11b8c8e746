"""Deterministic shuffling into shards using a Feistel permutation with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.llm.batches import random_uint64, splitmix64
from shelfkin.llm.documents import restore_columns, with_working_columns
from shelfkin.operators.ordering import with_row_number
from shelfkin.operators.rows import row_hash
from shelfkin.runtime import arrow_batch_udf, pickle_module_by_value

pickle_module_by_value(__name__)

FEISTEL_STEPS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``range(rows)`` that can be applied and inverted without a lookup table."""

    rows: int
    seed: int = 0

    def positions(self, row_numbers: Sequence[int]) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, random_uint64(self.seed, FEISTEL_STEPS))

    def row_numbers(self, positions: Sequence[int]) -> np.ndarray:
        """Map shuffled positions back to row numbers. A row's position is ``slot * num_shards + shard``."""
        return self._walk(positions, random_uint64(self.seed, FEISTEL_STEPS)[::-1])

    def _walk(self, values: Sequence[int], keys: np.ndarray) -> np.ndarray:
        """Cycle-walk until every value is in range, since the network's domain is up to four times ``rows``."""
        values = np.array(values).astype(np.uint64)
        if (values >= self.rows).any():
            raise ValueError(f"Numbers must be at least 0 and below {self.rows}")
        half_bits = ((self.rows - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in keys:
                left, right = right, left ^ (splitmix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.rows]
        return values


def assign_shards(
    df: DataFrame, num_shards: int, *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``row_number`` in ``key`` order, and its ``shard`` and ``slot`` after shuffling.

    Shuffled rows are assigned round-robin, so shard row counts differ by at most one and slots are contiguous from
    0. The result depends on the rows and the seed, not on input order or partitioning.

    Null keys sort first, and ties are broken by a hash of the row. Duplicate rows each get their own slot. The other
    columns have no further effect on the assignment. Existing columns with the output names are overwritten. Empty
    input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    working_df = with_working_columns(df, key=key)
    # The partition ID only spreads out exact duplicates, whose relative order does not affect the result.
    sortable_df = working_df.withColumns(
        {"tie": row_hash(working_df), "origin": F.spark_partition_id()}
    )
    numbered = with_row_number(sortable_df, ["key", "tie", "origin"], "number")
    permutation = FeistelPermutation(numbered.rows, seed)

    @arrow_batch_udf("bigint")
    def shuffled_position(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()).view(np.int64))

    shuffled_df = numbered.frame.withColumn("position", shuffled_position("number"))
    shard = (F.col("position") % num_shards).cast("int")
    slot = F.expr(f"position div {num_shards:d}")
    return restore_columns(
        shuffled_df, df, row_number=F.col("number"), shard=shard, slot=slot
    )


def write_shards(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write rows with ``shard`` and ``slot`` columns to a new directory, partitioned by shard.

    Large shards are written by multiple tasks. Reading a shard's files in filename order yields rows in slot order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.save(path, file_format, partitionBy="shard")
