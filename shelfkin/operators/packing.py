"""Tables stored as serialized Arrow blocks, and shuffle-free joins between those blocks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import run_starts
from shelfkin.runtime import (
    BROADCAST_BYTES,
    TILE_ROWS,
    SizedFrame,
    materialize,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

# Approximate maximum size of a block, in uncompressed bytes.
BLOCK_BYTES = 16 << 20


def serialize_table(table: pa.Table, compression: str | None = None) -> bytes:
    """Serialize a table to bytes in the Arrow IPC stream format."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=compression)
    ) as stream:
        stream.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()


def rebatch_as_tables(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= batch_size:
            table = pa.Table.from_batches(buffered)
            yield table.slice(0, batch_size)
            buffered = table.slice(batch_size).to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def split_by(table: pa.Table, key_col: str) -> Iterator[tuple[int, pa.Table]]:
    """Group a non-empty table by an integer column, yielding each key and its other columns in original row order."""
    keys = table[key_col].to_numpy()
    values = table.drop_columns(key_col).combine_chunks()
    order = np.argsort(keys, kind="stable")
    for row_indices in np.split(order, run_starts(keys[order])[1:]):
        yield int(keys[row_indices[0]]), values.take(row_indices)


def estimate_block_count(sized_df: SizedFrame) -> int:
    """Estimate the number of blocks needed to stay within the per-block byte and row limits."""
    return max(
        1,
        math.ceil(
            max(
                sized_df.bytes / BLOCK_BYTES,
                sized_df.rows / TILE_ROWS.of(sized_df.frame.sparkSession),
            )
        ),
    )


def pack_partitions(
    df: DataFrame, block_id_col: str, num_blocks: int, output_col: str
) -> SizedFrame:
    """Materialize each block's rows as one binary value in its own partition. IDs must be below ``num_blocks``."""

    def serialize_block(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                block_id_col: group[block_id_col][:1],
                output_col: [serialize_table(group.drop_columns(block_id_col))],
            }
        )

    grouped = (
        df.withColumn(block_id_col, F.col(block_id_col).cast("int"))
        .repartitionById(num_blocks, block_id_col)
        .groupBy(block_id_col)
    )
    return materialize(
        grouped.applyInArrow(
            serialize_block, f"{block_id_col} int, {output_col} binary"
        )
    )


def block_nested_loop_join(
    blocks: SizedFrame,
    buffered_df: DataFrame,
    condition: Column,
    max_partitions: int | None = None,
) -> DataFrame:
    """Join materialized blocks to ``buffered_df``, each partition of which must fit in a task's memory.

    Blocks are streamed again for each partition of ``buffered_df``, whereas an equi-join would shuffle a copy for
    each match. They are coalesced to a partition count bounded by cluster size rather than data size, so a task that
    aggregates or ranks its matches emits only a few partial results per row. If those results are large and
    ``buffered_df`` already keeps all cores busy, use ``max_partitions`` to cap their number on any cluster.
    """
    spark = buffered_df.sparkSession
    required_partitions = blocks.bytes // max(BROADCAST_BYTES.of(spark), 1) + 1
    num_partitions = min(
        required_partitions,
        max_partitions or max(2, math.isqrt(spark.sparkContext.defaultParallelism)),
    )
    return blocks.frame.coalesce(num_partitions).join(
        buffered_df.hint("shuffle_replicate_nl"), condition
    )
