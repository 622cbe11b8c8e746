from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfkin.runtime import (
    materialize,
    measure,
    new_scratch_path,
    get_checkpoint_dir,
    small_batches,
    spread,
)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "trial").startswith(f"{checkpoint_dir}/trial-")
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).frame.rdd.toDebugString().decode()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_size_estimate_handles_nested_and_null_values(spark):
    nested = F.struct(
        F.array(F.repeat(F.lit("é"), 500)).alias("texts"),
        F.create_map(F.lit(1), F.lit("x")).alias("map"),
    )
    df = spark.range(10).select(
        F.when(F.col("id") < 5, nested).alias("nested"),
        F.array_repeat(F.lit(1.0), 100).alias("v"),
    )
    materialized = materialize(df)
    assert (materialized.rows, materialized.bytes) == (10, measure(df).bytes)
    assert 13_000 < materialized.bytes < 14_000
    assert materialize(df.limit(0)).bytes == 0


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism + 1)
    assert spread(partitioned_df) is partitioned_df
    assert (
        spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == parallelism
    )


def test_small_batches_limits_arrow_batch_size_and_restores_config(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    def collect_batch_sizes():
        df = spark.range(0, 4, 1, 1).select(
            F.repeat(F.col("id").cast("string"), 2 << 20)
        )
        return [
            row[0] for row in df.mapInArrow(count_batch_rows, "rows bigint").collect()
        ]

    with small_batches(spark):
        assert collect_batch_sizes() == [1, 1, 1, 1]
    assert collect_batch_sizes() == [4]
