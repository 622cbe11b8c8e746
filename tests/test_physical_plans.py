"""Tests for physical plan properties that determine how queries scale to large tables."""

import re

import pytest
from shelfkin.plans import embeddings, matching, trips


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        trips.trip_feature_vectors,
        trips.trip_splits,
    ],
)
def test_row_wise_queries_avoid_python_udfs_and_shuffles(
    spark, tiny_dir, plan_of, query
):
    assert not re.search(
        "Python|Arrow|hashpartitioning|SinglePartition", plan_of(query(spark, tiny_dir))
    )


def test_pooling_with_small_model_uses_single_arrow_udf_and_no_join(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        embeddings.text_mean_vectors(spark, tiny_dir).where("known_tokens > 0")
    )
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1 and "Join" not in plan


def test_date_range_query_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, plan_of
):
    plan = plan_of(trips.dropoff_features_date_range(spark, tiny_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(tpep_dropoff_datetime.*LessThan\(tpep_dropoff_datetime",
        plan,
    )
    assert (
        "ReadSchema: struct<tpep_dropoff_datetime:timestamp,dropoff_zip:bigint>" in plan
    )


def test_month_filter_prunes_time_series_partitions(spark, tiny_dir, plan_of):
    assert re.search(
        r"PartitionFilters: .*2022-01",
        plan_of(trips.dropoff_features(spark, tiny_dir).where("yyyy_mm = '2022-01'")),
    )


def test_large_distance_matrix_avoids_window_ranking(
    spark, tiny_dir, as_if_large, plan_of
):
    assert "Window" not in plan_of(matching.distance_matrix(spark, tiny_dir))


@pytest.mark.parametrize(
    "query", [matching.similarity_matrix, matching.query_top_matches]
)
def test_large_inputs_avoid_cross_join_and_single_partition(
    spark, tiny_dir, as_if_large, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition", plan_of(query(spark, tiny_dir))
    )


@pytest.mark.parametrize(
    ("query", "fact_key"),
    [(trips.fare_training_set_asof, "trip_id")],
)
def test_large_fact_tables_are_not_materialized(
    spark, awkward_dir, as_if_large, stored_columns, query, fact_key
):
    query(spark, awkward_dir)
    # The only fact rows that may be materialized are each customer's latest purchases, which have a recency column.
    assert stored_columns and all(
        fact_key not in columns or "recency" in columns for columns in stored_columns
    )
