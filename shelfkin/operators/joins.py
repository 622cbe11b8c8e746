"""Skew-resistant joins that stay balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkin.functions.times import floor_time
from shelfkin.operators.rows import row_hash
from shelfkin.runtime import (
    BROADCAST_BYTES,
    TASK_ROWS,
    SizedFrame,
    as_dataframe,
    materialize,
    row_bytes,
)

# Keys are hashed into this many slots, and each slot is salted according to its most skewed key. This bounds the
# size of the salt count table, regardless of how many keys are skewed.
KEY_SLOTS = 1 << 20
# Size of one key bitmap row: a word index and a 64-bit word.
BITMAP_ROW_BYTES = 16
# Above this many keys per bitmap row, the false positive rate is too high for the broadcast to pay off.
BITMAP_ROW_KEYS = 32


def key_slot(key_hash: Column | str) -> Column:
    return F.pmod(key_hash, F.lit(KEY_SLOTS))


def measured_join(
    left: DataFrame,
    right: DataFrame | SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join on keys with few duplicates, broadcasting ``right`` if its measured size allows."""
    right = materialize(right)
    return left.join(
        right.frame.hint(
            "broadcast" if right.broadcastable else choose_shuffle_hint(right)
        ),
        list(keys),
        how,
    )


def selective_join(
    left: DataFrame,
    right: DataFrame | SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`measured_join`, for a ``left`` that is cheap to rescan and has many unmatched rows.

    If ``right`` is too large to broadcast, a bitmap of its key hashes is broadcast instead, within the same size
    limit. Only rows whose bit is set are shuffled. The rest cannot match, and are dropped or passed through without
    a shuffle, depending on the join type.
    """
    keys, right = list(keys), materialize(right)
    num_words = min(
        right.rows, BROADCAST_BYTES.of(left.sparkSession) // BITMAP_ROW_BYTES
    )
    if right.broadcastable or right.rows > BITMAP_ROW_KEYS * num_words:
        return measured_join(left, right, keys, how)

    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    by_word = _cast_join_keys(right.frame, left, keys).groupBy(
        word_index.alias("_bitmap_word")
    )
    bitmap = F.broadcast(
        materialize(by_word.agg(F.bit_or(bit_mask).alias("_bitmap_bits"))).frame
    )
    might_match = (word_index == F.col("_bitmap_word")) & (
        bit_mask.bitwiseAND(F.col("_bitmap_bits")) != 0
    )

    joined = measured_join(
        left.join(bitmap, might_match, "left_semi"), right, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        left.join(bitmap, might_match, "left_anti"), allowMissingColumns=True
    )


def skew_aware_join(
    left: DataFrame | SizedFrame,
    right: DataFrame | SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` equi-join, salting skewed keys.

    One side is broadcast if its measured size allows. Otherwise both sides are shuffled, and each key with too many
    row pairs is salted across a grid of tasks. Detecting skew requires an extra scan of the keys of ``left``. Set
    ``costly`` to materialize it instead when it is expensive to recompute, such as a search result.
    """
    keys, right = list(keys), materialize(right)
    if right.broadcastable:
        return measured_join(as_dataframe(left), right, keys, how)
    left = materialize(left) if costly else left
    left_df = as_dataframe(left)
    if how == "inner" and isinstance(left, SizedFrame) and left.broadcastable:
        return F.broadcast(left_df).join(right.frame, keys)

    skewed_slots = materialize(
        _find_skewed_slots(left_df, right.frame, keys, split_right=how == "inner")
    )
    if not skewed_slots.rows:
        return measured_join(left_df, right, keys, how)
    salted_left = _salt_and_replicate(
        left_df, keys, skewed_slots.frame, "_grid_left", "_grid_right"
    )
    salted_right = _salt_and_replicate(
        _cast_join_keys(right.frame, left_df, keys),
        keys,
        skewed_slots.frame,
        "_grid_right",
        "_grid_left",
    )
    joined = salted_left.join(
        salted_right.hint(choose_shuffle_hint(right)),
        [*keys, "_grid_left", "_grid_right"],
        how,
    )
    return joined.drop("_grid_left", "_grid_right")


def partial_broadcast_join(
    rows: DataFrame, known: SizedFrame, key: str, frequency_col: str, how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left`` join to the lookup table ``known``, which has key frequencies in ``frequency_col``.

    If the table is too large to broadcast in full, as many of its most frequent keys as fit are broadcast. These
    cover most rows and every hot key, so only a small, evenly distributed tail is shuffled. ``rows`` should be cheap
    to recompute.
    """
    if known.broadcastable:
        return measured_join(rows, known, [key], how)
    freq_bucket = F.floor(4 * F.log2(frequency_col))
    bucket_sizes = sorted(
        known.frame.groupBy(freq_bucket).agg(F.sum(row_bytes(known.frame))).collect(),
        reverse=True,
    )
    max_bytes = BROADCAST_BYTES.of(rows.sparkSession)
    broadcast_buckets = [
        row[0]
        for row, total in zip(bucket_sizes, accumulate(row[1] for row in bucket_sizes))
        if total <= max_bytes
    ]
    if not broadcast_buckets:
        return skew_aware_join(rows, known, [key], how)

    frequent = F.broadcast(known.frame.where(freq_bucket >= broadcast_buckets[-1]))
    tail = selective_join(
        rows.join(frequent, key, "left_anti"),
        known.where(freq_bucket < broadcast_buckets[-1]),
        [key],
        how,
    )
    return rows.join(frequent, key).unionByName(tail)


def choose_shuffle_hint(right: SizedFrame) -> str:
    """Choose a shuffle hash join, which avoids a sort, if ``right`` is small per partition; otherwise sort-merge."""
    spark = right.frame.sparkSession
    bytes_per_partition = right.bytes / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        "shuffle_hash" if bytes_per_partition <= BROADCAST_BYTES.of(spark) else "merge"
    )


def _cast_join_keys(
    rows: DataFrame, reference_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Cast the join keys to their types in ``reference_df``. Equal keys only hash equally if their types match."""
    schema = reference_df.schema.toNullable()
    return rows.withColumns(
        {key: F.col(key).try_cast(schema[key].dataType) for key in keys}
    )


def _find_skewed_slots(
    left: DataFrame, right: DataFrame, keys: list[str], split_right: bool
) -> DataFrame:
    """Return the hash slots of the skewed keys, with the number of salt values for each side."""
    max_task_rows = TASK_ROWS.of(left.sparkSession)
    key_hash = F.xxhash64(*keys).alias("digest")
    right_hashes = _cast_join_keys(right, left, keys).select(key_hash, F.lit(False))
    all_hashes = left.select(key_hash, F.lit(True).alias("is_left")).union(right_hashes)
    key_counts = all_hashes.groupBy("digest").agg(
        F.greatest(F.count_if("is_left"), F.lit(1)).cast("double").alias("left"),
        F.greatest(F.count_if(~F.col("is_left")), F.lit(1))
        .cast("double")
        .alias("right"),
    )

    def count_salts(side: str, other_side: str) -> Column:
        return F.max(
            F.ceil(
                F.col(side)
                / F.greatest(
                    F.lit(math.sqrt(max_task_rows)), max_task_rows / F.col(other_side)
                )
            )
        )

    skewed_keys = key_counts.where(F.col("left") * F.col("right") > max_task_rows)
    return skewed_keys.groupBy(key_slot("digest").alias("_grid_slot")).agg(
        count_salts("left", "right").alias("_grid_left_lanes"),
        (
            count_salts("right", "left") if split_right else F.lit(1).cast("bigint")
        ).alias("_grid_right_lanes"),
    )


def _salt_and_replicate(
    rows: DataFrame, keys: list[str], hot: DataFrame, salt_col: str, other_salt_col: str
) -> DataFrame:
    """Assign each row one salt value for its own side and replicate it for every salt value of the other side."""
    num_salts, num_other_salts = (
        F.coalesce(f"{side}_lanes", F.lit(1)) for side in (salt_col, other_salt_col)
    )
    with_salt_counts = rows.withColumn("_grid_slot", key_slot(F.xxhash64(*keys))).join(
        F.broadcast(hot), "_grid_slot", "left"
    )
    # Salting by row ID spreads out even exact duplicates. Sorting first keeps the IDs stable across task retries.
    return (
        with_salt_counts.sortWithinPartitions(F.when(num_salts > 1, row_hash(rows)))
        .withColumn(
            salt_col, F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_salts)
        )
        .withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), num_other_salts - 1))
        )
        .drop("_grid_slot", f"{salt_col}_lanes", f"{other_salt_col}_lanes")
    )


def as_of_lookup(
    probes: DataFrame, history: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Return the latest ``history`` row as of each distinct key and time in ``probes``.

    ``history`` must have one row per key and time. Exact time matches are included, and unmatched probes are
    dropped. Each key's timeline is partitioned by day, and each day is seeded with the last row preceding it.
    """
    value_cols = [name for name in history.columns if name not in (*keys, time)]
    day = floor_time(time, timedelta(days=1)).alias("_day")
    history_rows = history.select(
        *keys, time, day, F.struct(*value_cols).alias("_values")
    )
    probe_rows = probes.select(*keys, time).distinct().select(*keys, time, day)
    timeline = materialize(
        history_rows.unionByName(probe_rows, allowMissingColumns=True).dropna(
            subset=[*keys, time]
        )
    ).frame

    is_probe = F.col("_values").isNull()
    daily_latest = timeline.groupBy(*keys, "_day").agg(
        F.max_by("_values", F.when(~is_probe, F.col(time))).alias("_values")
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = daily_latest.withColumn(
        "_values", F.last("_values", ignorenulls=True).over(prior_days_window)
    ).where(~is_probe)

    intraday_window = Window.partitionBy(*keys, "_day").orderBy(
        F.asc_nulls_first(time), is_probe
    )
    latest = F.last("_values", ignorenulls=True).over(
        intraday_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.unionByName(
        seed_rows, allowMissingColumns=True
    ).withColumn("_latest", latest)
    return forward_filled.where(is_probe & F.col("_latest").isNotNull()).select(
        *keys, time, "_latest.*"
    )
