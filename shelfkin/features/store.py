"""Feature table operations: upserts by primary key and feature lookups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.times import floor_time
from shelfkin.operators.joins import skew_aware_join, as_of_lookup
from shelfkin.operators.rows import find_key_violations
from shelfkin.runtime import Setting, materialize, measure
from shelfkin.sources.tables import BUCKET_COLUMN, Snapshot, Table, Warehouse

# The number of hash partitions for a new feature table that has no partition column.
KEY_BUCKETS = Setting("spark.shelfkin.keyBuckets", 8)
# Spark's partition name for null and empty values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableKey:
    """The primary key of a feature table."""

    columns: tuple[str, ...]
    time: str | None = None
    """For a time series table, the valid-from timestamp column. It is part of the key."""
    partition: str | None = None
    """A partition column derived from the key. If unset, the table is hash-partitioned by key."""

    @property
    def all_columns(self) -> list[str]:
        return [*self.columns, self.time] if self.time else list(self.columns)


def upsert(
    table: Table,
    updates: DataFrame,
    key: TableKey,
    sequence_col: str | None = None,
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Merge ``updates`` into the table: update matching keys, insert new keys and keep all other rows.

    The table is created if it does not exist. Null or duplicate keys are rejected, as is a schema or key mismatch
    with the table. With ``sequence_col``, an existing row is kept if it has the higher value in that column. Only
    partitions with changed rows are rewritten. The commit is the last step, so an interrupted merge leaves the
    table unchanged.
    """
    current = table.snapshot()
    keys = key.all_columns
    partition = key.partition or BUCKET_COLUMN
    num_buckets = (current.properties if current else {}).get(
        "buckets"
    ) or KEY_BUCKETS.of(table.spark)

    def with_partition_col(df: DataFrame) -> DataFrame:
        return (
            df
            if key.partition
            else df.withColumn(
                BUCKET_COLUMN, F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
            )
        )

    def stage(df: DataFrame) -> Snapshot:
        return table.stage(
            (
                df
                if key.partition
                else with_partition_col(df).hint("rebalance", BUCKET_COLUMN)
            ),
            partition,
        )

    key_properties = {"keys": list(key.columns), "time_key": key.time}
    if current:
        stored_key_properties = {
            name: current.properties.get(name) for name in key_properties
        }
        current.check_columns(with_partition_col(updates))
        if (stored_key_properties, current.partition_column) != (
            key_properties,
            partition,
        ):
            raise ValueError(
                f"Table {table.name} has another key or partition column: {stored_key_properties}"
            )
        updates = updates.select(
            [name for name in current.schema.names if name != BUCKET_COLUMN]
        )

    staged = stage(updates)
    if violations := find_key_violations(table.read(staged), keys).take(3):
        raise ValueError(
            f"Null or repeated keys for table {table.name}, such as {[row.asDict() for row in violations]}"
        )

    overlap = staged.folders.keys() & current.folders.keys() if current else set()
    folders = dict(staged.only(staged.folders.keys() - overlap).folders)
    if overlap:
        changes = _get_changed_rows(
            table.read(current.only(overlap)),
            table.read(staged.only(overlap)),
            keys,
            sequence_col,
        )
        changed_partitions = (
            with_partition_col(changes)
            .select(F.col(partition).cast("string"))
            .distinct()
            .collect()
        )
        if changed_partitions:
            existing = table.read(
                current.only(row[0] or NULL_PARTITION for row in changed_partitions)
            )
            folders |= stage(
                existing.join(changes, keys, "left_anti")
                .unionByName(changes)
                .select(existing.columns)
            ).folders
    properties = {**key_properties, "buckets": num_buckets, **(properties or {})}
    table.commit_partitions(replace(staged, folders=folders), current, properties)


def _get_changed_rows(
    existing: DataFrame, updates: DataFrame, keys: list[str], sequence_col: str | None
) -> DataFrame:
    """Return the updates that have a new key, or that differ from the existing row and are not older than it."""
    row_struct = F.struct(
        *(
            F.to_json(name).alias(name) if "map<" in dtype else name
            for name, dtype in updates.dtypes
        )
    )
    joined = updates.join(
        existing.select(*keys, row_struct.alias("_stored")), keys, "left"
    )
    is_stale = (
        (F.col(sequence_col) < F.col("_stored")[sequence_col]).eqNullSafe(True)
        if sequence_col
        else F.lit(False)
    )
    return materialize(
        joined.where(~row_struct.eqNullSafe(F.col("_stored")) & ~is_stale).drop(
            "_stored"
        )
    ).frame


def with_merge_outcome(
    merged: DataFrame, before: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``outcome`` column (``kept``, ``inserted`` or ``updated``) for a merge of ``updates`` into ``before``."""
    flagged = merged.join(
        before.select(*keys, F.lit(True).alias("_old")), list(keys), "left"
    )
    flagged = flagged.join(
        updates.select(*keys, F.lit(True).alias("_new")), list(keys), "left"
    )
    outcome = (
        F.when(F.isnull("_new"), "kept")
        .when(F.isnull("_old"), "inserted")
        .otherwise("updated")
    )
    return flagged.withColumn("outcome", outcome).drop("_old", "_new")


@dataclass(frozen=True)
class FeatureLookup:
    """Specifies a feature table, the features to fetch from it and the join keys."""

    table_name: str
    features: Sequence[str]
    keys: Sequence[str]
    """The join key columns of the input, in the same order as the table's key columns."""
    time: str | None = None
    """For a time series table, the input timestamp column for the point-in-time lookup."""
    time_step_minutes: int | None = None
    """If set, the timestamp is rounded down to a multiple of this interval before the lookup."""
    found_flag: str | None = None
    """The name of an optional boolean column that indicates whether the lookup found a match."""


def with_features(
    warehouse: Warehouse,
    df: DataFrame,
    lookups: Iterable[FeatureLookup],
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Left-join stored features without dropping or duplicating rows, then drop the columns in ``exclude``.

    Time series tables use an as-of join: each row gets the latest features for its key at or before its timestamp.
    """
    result = df
    for lookup in lookups:
        table = warehouse.table(lookup.table_name)
        current = table.snapshot()
        stored = table.read(current)
        keys, time_key = current.properties.get("keys", []), current.properties.get(
            "time_key"
        )
        if len(lookup.keys) != len(keys) or bool(lookup.time) != bool(time_key):
            raise ValueError(
                f"Table {table.name} is keyed by {keys} and the time column {time_key}"
            )
        if conflicting_cols := set(lookup.features) & set(result.columns):
            raise ValueError(
                f"The rows already have the columns {sorted(conflicting_cols)}"
            )

        key_aliases = [f"_key_{i}" for i in range(len(keys))]
        join_keys = {
            name: F.col(column) for name, column in zip(key_aliases, lookup.keys)
        }
        lookup_cols = [
            F.col(column).alias(name) for name, column in zip(key_aliases, keys)
        ]
        lookup_cols += [*lookup.features, F.lit(True).alias("_found")]
        if time_key:
            step = lookup.time_step_minutes
            join_keys["_time"] = (
                floor_time(lookup.time, timedelta(minutes=step))
                if step
                else F.col(lookup.time)
            )
            history = stored.select(*lookup_cols, F.col(time_key).alias("_time"))
            features = as_of_lookup(
                df.withColumns(join_keys), history, key_aliases, "_time"
            )
        else:
            features = measure(stored.select(lookup_cols))

        result = skew_aware_join(
            result.withColumns(join_keys), features, list(join_keys), "left"
        )
        if lookup.found_flag:
            result = result.withColumn(lookup.found_flag, F.isnotnull("_found"))
        result = result.drop(*join_keys, "_found")
    return result.drop(*exclude)
