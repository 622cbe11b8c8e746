"""Row numbers, running totals and top-N selection that avoid processing a table or large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkin.functions.vectors import array_literal
from shelfkin.operators.joins import skew_aware_join, key_slot
from shelfkin.runtime import TASK_ROWS, SizedFrame, materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, start: int = 0
) -> SizedFrame:
    """Add consecutive row numbers beginning at ``start``. The input is scanned twice, so it should be cheap to read.

    Rows are range-partitioned and sorted, and each partition is offset by the row counts of the preceding ones.
    """
    sorted_rows = materialize(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    num_partitions = sorted_rows.frame.rdd.getNumPartitions()
    partition_sizes = (
        dict(sorted_rows.frame.groupBy(F.spark_partition_id()).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = array_literal(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(num_partitions)), initial=start
        ),
        "bigint",
    )
    row_id = F.col("_position_serial")
    row_number = offsets[F.shiftright(row_id, ROW_BITS).cast("int")] + row_id % (
        1 << ROW_BITS
    )
    numbered = sorted_rows.frame.withColumn(
        "_position_serial", F.monotonically_increasing_id()
    ).withColumn(output_col, row_number)
    return replace(
        sorted_rows,
        frame=numbered.drop("_position_serial"),
        bytes=sorted_rows.bytes + 8 * sorted_rows.rows,
    )


def top_n_per_group(
    df: DataFrame, group_by: Order, order_by: Order, limit: int | None, rank_col: str
) -> DataFrame:
    """Rank each group's rows from 1 and keep the top ``limit``. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked if limit is None else ranked.where(F.col(rank_col) <= limit)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a running total per group, including the current row, for each non-null expression in ``totals``.

    Small groups use a plain window. Groups too large for one task are range-partitioned by the sort order, and each
    partition is offset by the totals of the preceding ones.
    """
    max_task_rows = TASK_ROWS.of(df.sparkSession)
    skewed_groups = (
        df.groupBy(F.xxhash64(*group_by).alias("digest"))
        .count()
        .where(F.col("count") > max_task_rows)
    )
    skewed_slots = materialize(
        skewed_groups.groupBy(key_slot("digest").alias("_slot")).agg(
            F.sum("count").alias("_rows")
        )
    )
    if not skewed_slots.rows:
        return _with_window_sums(df, group_by, order_by, totals)

    slots = F.broadcast(skewed_slots.frame)
    in_slot = key_slot(F.xxhash64(*group_by)) == F.col("_slot")
    num_partitions = math.ceil(
        2 * skewed_slots.frame.agg(F.sum("_rows")).first()[0] / max_task_rows
    )
    partitioned = df.join(slots, in_slot, "left_semi").repartitionByRange(
        num_partitions, *group_by, *order_by
    )
    skewed_df = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id())
    ).frame
    skewed_df = skewed_df.withColumn("_group", F.struct(*group_by))

    # Ranges are contiguous, so this has at most one row per partition plus one per skewed group.
    partition_sums = skewed_df.groupBy("_group", "_slice").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    running_window = Window.partitionBy("_group").orderBy("_slice")
    prior_totals = F.struct(
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(name)
            for name in totals
        )
    )
    offsets = partition_sums.select("_group", "_slice", prior_totals.alias("_before"))

    skewed_totals = _with_window_sums(
        skew_aware_join(skewed_df, offsets, ["_group", "_slice"]),
        [*group_by, "_slice"],
        order_by,
        totals,
    )
    skewed_totals = skewed_totals.withColumns(
        {name: F.col(name) + F.col("_before")[name] for name in totals}
    )
    unskewed_totals = _with_window_sums(
        df.join(slots, in_slot, "left_anti"), group_by, order_by, totals
    )
    return unskewed_totals.unionByName(
        skewed_totals.drop("_group", "_slice", "_before")
    )


def _with_window_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    totals: Mapping[str, Column],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
