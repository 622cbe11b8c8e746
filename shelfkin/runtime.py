"""Runtime utilities for task sizing and checkpointing intermediate results."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter read from the session config. These settings never affect exact results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast table, in uncompressed bytes.
BROADCAST_BYTES = Setting("spark.shelfkin.broadcastBytes", 64 << 20)
# Skew threshold: keys with more rows than this are split across multiple tasks.
TASK_ROWS = Setting("spark.shelfkin.taskRows", 250_000)
# The number of vectors from each side that one task of a partitioned search holds in memory.
TILE_ROWS = Setting("spark.shelfkin.tileRows", 32_768)
# Target size when coalescing stored partitions, in uncompressed bytes.
TASK_BYTES = 32 << 20
# Soft size limit for small Arrow batches: the row that reaches the limit is still included.
SMALL_BATCH_BYTES = 1 << 20


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shelfkin-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if it has none.

    Prefers ``spark.checkpoint.dir`` over the context's directory. Only local mode falls back to a temp directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = _local_temp_dir().name
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame that is cheap to rescan, with its measured row count and uncompressed size."""

    frame: DataFrame
    rows: int
    bytes: int
    exact: bool = True
    """False once rows or columns have been dropped, in which case ``rows`` and ``bytes`` are upper bounds."""

    @property
    def broadcastable(self) -> bool:
        return self.bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    def select(self, *columns: Column | str) -> SizedFrame:
        """Select or rename a subset of the columns."""
        df = self.frame.select(*columns)
        return replace(
            self,
            frame=df,
            exact=self.exact and len(df.columns) == len(self.frame.columns),
        )

    def renamed(self, *names: str) -> SizedFrame:
        return replace(self, frame=self.frame.toDF(*names))

    def where(self, condition: Column) -> SizedFrame:
        return replace(self, frame=self.frame.where(condition), exact=False)

    def spread(self) -> DataFrame:
        """Return the DataFrame, repartitioned if it has fewer partitions than the default parallelism."""
        parallelism = self.frame.sparkSession.sparkContext.defaultParallelism
        return (
            self.frame
            if self.frame.rdd.getNumPartitions() >= parallelism
            else self.frame.repartition(parallelism)
        )

    def packed(self) -> SizedFrame:
        """Coalesce small partitions, since each one costs a task on every read."""
        spark = self.frame.sparkSession
        num_partitions = max(
            self.rows / TASK_ROWS.of(spark),
            self.bytes / TASK_BYTES,
            spark.sparkContext.defaultParallelism,
        )
        return replace(self, frame=self.frame.coalesce(math.ceil(num_partitions)))


def as_dataframe(data: DataFrame | SizedFrame) -> DataFrame:
    return data.frame if isinstance(data, SizedFrame) else data


def _value_bytes(expr: str, data_type: DataType) -> str:
    """Build SQL to estimate a value's size in Spark's row format: an 8-byte slot plus any variable-length data."""
    match data_type:
        case StructType():
            variable_bytes = " + ".join(
                _value_bytes(f"{expr}.`{field.name}`", field.dataType)
                for field in data_type
            )
        case MapType():
            key_bytes = _value_bytes(f"map_keys({expr})", ArrayType(data_type.keyType))
            variable_bytes = f"{key_bytes} + {_value_bytes(f'map_values({expr})', ArrayType(data_type.valueType))}"
        case ArrayType(elementType=FloatType() | IntegerType()):
            variable_bytes = f"4L * array_size({expr})"
        case ArrayType(elementType=NumericType()):
            variable_bytes = f"8L * array_size({expr})"
        case ArrayType():
            variable_bytes = f"aggregate({expr}, 0L, (total, item) -> total + {_value_bytes('item', data_type.elementType)})"
        case StringType() | BinaryType():
            variable_bytes = f"octet_length({expr})"
        case _:
            return "8L"
    return f"8L + coalesce({variable_bytes}, 0)"


def row_bytes(df: DataFrame) -> Column:
    """Return a column that estimates each row's uncompressed size in bytes."""
    return F.expr(
        " + ".join(
            _value_bytes(f"`{field.name}`", field.dataType) for field in df.schema
        )
    )


def _size_metrics(df: DataFrame) -> list[Column]:
    return [F.count("*").alias("rows"), F.sum(row_bytes(df)).alias("bytes")]


def measure(df: DataFrame) -> SizedFrame:
    """Compute the row count and size of a DataFrame that is already cheap to scan, such as a stored table."""
    metrics = df.agg(*_size_metrics(df)).first()
    return SizedFrame(df, metrics["rows"], metrics["bytes"] or 0)


def materialize(data: DataFrame | SizedFrame) -> SizedFrame:
    """Checkpoint a DataFrame, collecting its size metrics in the same pass.

    The checkpoint survives executor loss and always yields the same rows in the same partitions and order. A
    ``SizedFrame`` is not checkpointed, but is re-measured if its size is an upper bound above the broadcast threshold.
    """
    if isinstance(data, SizedFrame):
        return data if data.exact or data.broadcastable else measure(data.frame)
    get_checkpoint_dir(data.sparkSession)
    observation = Observation()
    checkpointed_df = data.observe(observation, *_size_metrics(data)).checkpoint()
    metrics = observation.get
    return SizedFrame(checkpointed_df, metrics["rows"], metrics["bytes"] or 0)


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled.

    Pass the underlying file scan as ``scan`` if ``df`` is more than a filtered scan.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df if num_partitions > parallelism else df.repartition(parallelism)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted weights, via Arrow so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def arrow_batch_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that creates an Arrow UDF which Spark evaluates only once per row.

    The UDF is marked non-deterministic to stop the optimiser from inlining it into downstream filters, which would
    recompute both the UDF and its inputs.
    """
    return lambda func: F.arrow_udf(func, return_type).asNondeterministic()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the size of Arrow batches sent to Python workers, restoring the session config on exit.

    Each task holds several off-heap copies of a batch, which uses significant memory at the default of 64 MB.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def pickle_module_by_value(module_name: str) -> None:
    """Serialise a module's code with the tasks that use it, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
