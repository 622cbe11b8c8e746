"""Detection of hash bucket collisions.

Each item hashes to one bucket in each of a dozen or more hash tables, and nearly all buckets are singletons. Entries
are therefore shuffled only once, packed into one binary row per bucket range. Large buckets are pre-aggregated
before the shuffle, and their members are recovered with a join afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import to_contiguous_array, run_starts, to_matrix
from shelfkin.llm.batches import get_string_buffers, splitmix64
from shelfkin.llm.documents import materialize_shared
from shelfkin.operators.joins import partial_broadcast_join
from shelfkin.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Target number of items per bucket range.
ITEMS_PER_RANGE = 30_000
# Buckets with more members than this are treated as large and pre-aggregated.
LARGE_BUCKET_THRESHOLD = 32


def find_bucket_collisions(items: DataFrame, item_count: int) -> DataFrame:
    """Return ``(bucket, label, lowest, count)`` for each member of every bucket with more than one item.

    ``items`` must have a 64-bit ``label`` and a ``keys`` array with one key per hash table; items without keys are
    skipped. ``lowest`` is the minimum label in the bucket.
    """
    items = items.where(F.size("keys") > 0)
    num_ranges = item_count // ITEMS_PER_RANGE + 8

    def pack_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = to_matrix(batch["keys"], np.int64)
            buckets = keys ^ np.arange(keys.shape[1]) << 32
            labels = batch["label"].to_numpy()[:, None]
            entries = np.stack(
                np.broadcast_arrays(buckets, labels, 1), axis=-1
            ).reshape(-1, 3)
            entries, aggregates, run_lengths = _aggregate_buckets(entries)
            is_large = aggregates[:, 2] > LARGE_BUCKET_THRESHOLD
            yield from _pack_by_range(
                entries[np.repeat(~is_large, run_lengths), :2], num_ranges
            )
            yield from _pack_by_range(aggregates[is_large], num_ranges)

    def find_collisions_in_range(chunks: pa.Table) -> pa.Table:
        """Return one row per member of each small bucket with a collision, and one summary row per large bucket."""
        raw_entries = np.pad(
            _unpack_rows(chunks, 2), ((0, 0), (0, 1)), constant_values=1
        )
        entries, aggregates, run_lengths = _aggregate_buckets(
            np.concatenate([raw_entries, _unpack_rows(chunks, 3)])
        )
        is_large = aggregates[:, 2] > LARGE_BUCKET_THRESHOLD
        is_small_collision = (aggregates[:, 2] > 1) & ~is_large
        bucket_stats = np.repeat(
            aggregates[is_small_collision, 1:], run_lengths[is_small_collision], axis=0
        )
        members = np.column_stack(
            [entries[np.repeat(is_small_collision, run_lengths), :2], bucket_stats]
        )
        rows = np.concatenate([members, aggregates[is_large][:, [0, 1, 1, 2]]])
        return pa.table(list(rows.T), ["bucket", "label", "lowest", "count"])

    packed_df = items.select("label", "keys").mapInArrow(
        pack_by_range, "range int, width int, numbers binary"
    )
    num_partitions = min(
        num_ranges, int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    by_range = packed_df.repartitionById(num_partitions, "range").groupBy("range")
    collisions = materialize_shared(
        by_range.applyInArrow(
            find_collisions_in_range,
            "bucket bigint, label bigint, lowest bigint, count bigint",
        )
    )
    large_buckets = materialize_shared(
        collisions.frame.where(F.col("count") > LARGE_BUCKET_THRESHOLD).drop("label")
    )
    if not large_buckets.rows:
        return collisions.frame

    entries = items.select("label", F.posexplode("keys").alias("table", "key"))
    bucket = F.col("key").bitwiseXOR(F.shiftleft(F.col("table").cast("bigint"), 32))
    large_bucket_members = partial_broadcast_join(
        entries.select(bucket.alias("bucket"), "label"),
        large_buckets,
        "bucket",
        "count",
    )
    return collisions.frame.where(F.col("count") <= LARGE_BUCKET_THRESHOLD).unionByName(
        large_bucket_members
    )


def _aggregate_buckets(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort ``(bucket, label, count)`` rows by bucket hash and aggregate them per bucket.

    Return the sorted rows, one ``(bucket, min label, total count)`` row per bucket, and each bucket's row count.
    """
    entries = entries.take(
        np.argsort(splitmix64(entries[:, 0].view(np.uint64))), axis=0
    )
    buckets, labels, counts = entries.T
    starts = run_starts(buckets)
    aggregates = (
        buckets[starts],
        np.minimum.reduceat(labels, starts),
        np.add.reduceat(counts, starts),
    )
    return entries, np.column_stack(aggregates), np.diff(starts, append=len(entries))


def _pack_by_range(rows: np.ndarray, num_ranges: int) -> Iterator[pa.RecordBatch]:
    """Serialize rows into one ``(range, width, numbers)`` record per range. Rows must be sorted by bucket hash."""
    if len(rows):
        range_ids = (
            (splitmix64(rows[:, 0].view(np.uint64)) >> 32) * num_ranges >> 32
        ).astype(np.int32)
        starts = run_starts(range_ids)
        chunks = [chunk.tobytes() for chunk in np.split(rows, starts[1:])]
        widths = np.full(len(starts), rows.shape[1], np.int32)
        yield pa.record_batch(
            {"range": range_ids[starts], "width": widths, "numbers": chunks}
        )


def _unpack_rows(chunks: pa.Table, width: int) -> np.ndarray:
    payloads = to_contiguous_array(
        chunks.filter(pc.equal(chunks["width"], width))["numbers"]
    )
    return get_string_buffers(payloads)[0].view(np.int64).reshape(-1, width)
