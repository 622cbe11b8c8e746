"""Helpers for filtering, hashing, validating and profiling the rows of a table."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.times import TimestampLike, to_datetime

# Log2 of the number of buckets in each HyperLogLog sketch, giving a standard error of about 0.8%.
SKETCH_BITS = 14


def _quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains a dot."""
    return F.col(f"`{name.replace('`', '``')}`")


def _is_present(df: DataFrame) -> dict[str, Column]:
    """Map each column name to a predicate that is true when its value is neither null nor NaN."""
    not_null = {name: _quoted_col(name).isNotNull() for name in df.columns}
    float_cols = (name for name, dtype in df.dtypes if dtype in ("float", "double"))
    return not_null | {
        name: not_null[name] & ~F.isnan(_quoted_col(name)) for name in float_cols
    }


def is_complete(df: DataFrame) -> Column:
    """Return a predicate for rows with no null or NaN. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return reduce(and_, _is_present(df).values())


def hash128(value: Column | str) -> Column:
    """Return a 128-bit hash for use as a surrogate key for a long value."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row. Maps and variants, which Spark cannot hash, are cast to strings first."""
    columns = ((_quoted_col(name), dtype) for name, dtype in df.dtypes)
    return F.xxhash64(
        *(
            value.cast("string") if re.search("map<|variant", dtype) else value
            for value, dtype in columns
        )
    )


def add_model_metadata(
    df: DataFrame, model_version: int, run_time: TimestampLike
) -> DataFrame:
    """Add the model version and the inference timestamp, truncated to seconds."""
    timestamp = to_datetime(run_time).replace(microsecond=0)
    return df.withColumns(
        {"model_version": F.lit(model_version), "inference_timestamp": F.lit(timestamp)}
    )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with ``line_count`` and ``problem`` columns."""
    has_null = F.array_contains(F.array(*(F.isnull(key) for key in keys)), True)
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("line_count"))
    violations = key_counts.where(has_null | (F.col("line_count") > 1))
    return violations.withColumn(
        "problem", F.when(has_null, "null_key").otherwise("repeated_key")
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``(column_name, null_count)`` for every column in a single pass. NaN counts as null."""
    counts = df.agg(
        *(F.count_if(~present).alias(name) for name, present in _is_present(df).items())
    )
    return counts.unpivot([], df.columns, "column_name", "null_count")


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, row_count, distinct_estimate)`` per column, using fixed-size HLL sketches in one pass."""

    def estimate_cardinality(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashes = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashes, SKETCH_BITS)).alias(name)

    estimates = df.agg(
        F.count("*").alias("row_count"), *map(estimate_cardinality, columns)
    )
    unpivoted = estimates.unpivot(
        "row_count", list(columns), "column_name", "distinct_estimate"
    )
    return unpivoted.select("column_name", "row_count", "distinct_estimate")
