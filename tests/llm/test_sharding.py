import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfkin.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.comparison import collect_sorted_rows
from tests.conftest import NO_COALESCE_CONF, session_settings
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_documents_df,
    with_clashing_columns,
)


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_invertible(rows):
    positions = FeistelPermutation(rows, seed=3).positions(range(rows))
    assert (
        sorted(positions)
        == list(FeistelPermutation(rows, seed=3).row_numbers(positions))
        == list(range(rows))
    )
    with pytest.raises(ValueError):
        FeistelPermutation(rows).positions([rows])


def test_permutation_supports_random_access_on_huge_table():
    permutation = FeistelPermutation(10**15)
    row_numbers = [0, 12345, 10**15 - 1]
    assert (
        list(permutation.row_numbers(permutation.positions(row_numbers))) == row_numbers
    )


def test_permutation_is_uncorrelated_with_input_order_and_other_seeds():
    positions, other_positions = (
        FeistelPermutation(20_000, seed).positions(range(20_000)).astype(float)
        for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [positions, other_positions, np.roll(positions, 1), np.arange(20_000)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_edge_case_rows_get_contiguous_slots_in_balanced_shards_regardless_of_partitioning(
    spark,
):
    rows = [(doc_id, "text") for doc_id in range(200)] + [(5, "text")] * 100
    rows += [(None, None), (None, ""), (7, "long " * 10**6)]
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'theirs' AS shard"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        sharded_df, repartitioned_df = (
            assign_shards(df, 7) for df in (docs_df, docs_df.repartition(5))
        )
    actual, actual_repartitioned = (
        collect_sorted_rows(df.select("row_number", "doc_id", "text", "shard", "slot"))
        for df in (sharded_df, repartitioned_df)
    )
    assert actual == actual_repartitioned
    assert [row[1] for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [slot * 7 + shard for *_, shard, slot in actual] == list(
        FeistelPermutation(len(rows)).positions(range(len(rows)))
    )
    assert_clashing_columns_survive(sharded_df)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    with session_settings(spark, NO_COALESCE_CONF):
        write_shards(
            assign_shards(spark.range(600), 2, key="id"), str(tmp_path / "shards")
        )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(300))


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 16).collect() == []
