"""Tests comparing general-purpose operators with brute-force references on skewed data."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfkin.functions.text import ngrams, tokenize
from shelfkin.operators import joins
from shelfkin.operators.components import connected_components
from shelfkin.operators.joins import (
    skew_aware_join,
    partial_broadcast_join,
    as_of_lookup,
    selective_join,
)
from shelfkin.operators.ordering import with_running_totals, with_row_number
from shelfkin.operators.pooling import WordVectors, mean_item_vectors
from shelfkin.operators.projection import project_2d
from shelfkin.operators.rows import estimate_distinct_counts, count_nulls
from shelfkin.operators.splits import exact_holdout_split, random_split, sample_weighted
from shelfkin.operators.terms import (
    count_terms,
    tfidf_matrix,
    build_vocabulary,
    vectorize_terms,
)
from shelfkin.runtime import BROADCAST_BYTES, create_local_dataframe, materialize
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.conftest import NO_COALESCE_CONF, session_settings


def make_skewed_df(spark, num_rows, value_col):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 23)
    return spark.range(num_rows).select(key.alias("key"), F.col("id").alias(value_col))


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_builtin_join(spark, either_size, how):
    left = make_skewed_df(spark, 300, "a")
    right = make_skewed_df(spark, 30, "b").withColumn("key", F.col("key").cast("int"))
    assert_same_rows(
        skew_aware_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_skew_aware_join_distributes_duplicate_rows_across_partitions(
    spark, as_if_large
):
    duplicates_df = spark.range(3000).select(F.lit(1).alias("key"))
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            largest_partition_fraction(
                skew_aware_join(
                    duplicates_df,
                    create_local_dataframe(spark, [(1, "x")], "key int, b string"),
                    ["key"],
                )
            )
            < 0.3
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "key", ["key", "struct(key AS id, 'x' AS tag)"], ids=["plain", "nested"]
)
def test_selective_join_matches_builtin_join(spark, how, key):
    left = make_skewed_df(spark, 300, "a").selectExpr("a", f"{key} AS key")
    right = (
        make_skewed_df(spark, 16, "b")
        .withColumn("key", F.col("key").cast("int"))
        .selectExpr(f"{key} AS key", "b")
    )
    with session_settings(spark, {BROADCAST_BYTES.key: "32"}):
        assert_same_rows(
            selective_join(left, right, ["key"], how), left.join(right, "key", how)
        )


def test_selective_join_filters_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    shuffled_dfs = []
    original_join = joins.measured_join
    monkeypatch.setattr(
        joins,
        "measured_join",
        lambda left, *args: shuffled_dfs.append(left) or original_join(left, *args),
    )
    with session_settings(spark, {BROADCAST_BYTES.key: "1000"}):
        assert (
            selective_join(
                spark.range(5000), spark.range(0, 5000, 25), ["id"], "left_anti"
            ).count()
            == 4800
        )
    assert 200 <= shuffled_dfs[0].count() < 600


@pytest.mark.parametrize("how", ["inner", "left"])
def test_partial_broadcast_join_matches_builtin_join(spark, how):
    df = make_skewed_df(spark, 300, "a")
    lookup = materialize(df.where("key < 20").groupBy("key").count())
    with session_settings(spark, {BROADCAST_BYTES.key: "64"}):
        assert_same_rows(
            partial_broadcast_join(df, lookup, "key", "count", how),
            df.join(lookup.frame, "key", how),
        )


def test_as_of_lookup_matches_brute_force(spark):
    rng = random.Random(1)
    start = datetime(2022, 1, 1, tzinfo=UTC)
    timestamps = [start + timedelta(hours=6 * step) for step in range(40)]
    history = [
        (key, time, rng.choice([None, 1, 2, 3]))
        for key in "ab"
        for time in rng.sample(timestamps[3:], 7)
    ]
    lookup_keys = [
        (key, time) for key in ("a", "b", "c", None) for time in (*timestamps, None)
    ] * 2
    expected = {
        (key, time, max(prior_rows)[2])
        for key, time in lookup_keys
        if time
        and (prior_rows := [row for row in history if row[0] == key and row[1] <= time])
    }
    actual_df = as_of_lookup(
        create_local_dataframe(spark, lookup_keys, "key string, time timestamp"),
        create_local_dataframe(spark, history, "key string, time timestamp, value int"),
        ["key"],
        "time",
    )
    assert Counter(collect_sorted_rows(actual_df)) == Counter(expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(
            make_skewed_df(spark, 500, "a"), [F.desc("key"), "a"], "place", start=7
        ).frame
    assert largest_partition_fraction(numbered_df) < 0.3
    assert_same_rows(
        numbered_df,
        numbered_df.withColumn(
            "place", F.row_number().over(Window.orderBy(F.desc("key"), "a")) + 6
        ),
    )


def test_running_totals_match_window_aggregates(spark, either_size):
    df = make_skewed_df(spark, 900, "a")
    window = Window.partitionBy("key").orderBy(F.desc("a"))
    expected_df = df.withColumns(
        {"number": F.count("*").over(window), "total": F.sum("a").over(window)}
    )
    assert_same_rows(
        with_running_totals(
            df, ["key"], [F.desc("a")], {"number": F.lit(1), "total": F.col("a")}
        ),
        expected_df,
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    rng = random.Random(2)
    node_ids = rng.sample(range(10_000), 700)
    chain = node_ids[:400]
    star = node_ids[400:690]
    cycle = node_ids[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (-1, -1),
    ]
    edges_df = create_local_dataframe(
        spark, rng.sample(edges * 2, 2 * len(edges)), "a int, b int"
    ).repartition(8)
    with session_settings(spark, NO_COALESCE_CONF):
        actual = collect_sorted_rows(connected_components(edges_df, "a", "b"))
    assert actual == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [[2 / 3, 1 / 3], [0, 0], [0, 0], [0, 0]]),
        ({"fallback_word": "unk"}, [[2 / 3, 1 / 3], [9, 9], [9, 9], [9, 9]]),
        (
            {"fallback_word": "absent", "count_unknown": True},
            [[2 / 4, 1 / 4], [0, 0], [0, 0], [0, 0]],
        ),
    ],
)
def test_word_vector_pooling(spark, either_size, options, expected):
    vectors_df = create_local_dataframe(
        spark,
        [("red", [1, 0]), ("mug", [0, 1]), ("unk", [9, 9])],
        "word string, vector array<float>",
    )
    texts_df = create_local_dataframe(
        spark,
        enumerate([["red", "mug", "zzz", "red"], ["zzz"], [], None]),
        "id int, tokens array<string>",
    )
    pooled_df = (
        WordVectors(vectors_df).embed(texts_df, "tokens", **options).drop("tokens")
    )
    assert collect_sorted_rows(pooled_df) == list(zip(range(4), [3, 0, 0, 0], expected))


def test_pooling_with_partial_broadcast_matches_full_broadcast(spark):
    rng = random.Random(4)
    vectors = [(f"w{i}", [rng.random(), rng.random()]) for i in range(40)]
    vectors_df = create_local_dataframe(
        spark, vectors, "word string, vector array<float>"
    )
    token_lists = [
        [f"w{int(rng.paretovariate(0.7))}" for _ in range(6)] for _ in range(80)
    ]
    texts_df = create_local_dataframe(
        spark, enumerate(token_lists + token_lists[:9]), "id int, tokens array<string>"
    )
    expected_df = WordVectors(vectors_df).embed(texts_df, "tokens")
    with session_settings(spark, {BROADCAST_BYTES.key: "150"}):
        assert_same_rows(WordVectors(vectors_df).embed(texts_df, "tokens"), expected_df)


def test_pooling_accepts_tokens_from_nested_higher_order_functions(spark):
    vectors_df = create_local_dataframe(
        spark, [("a b c", [1, 2])], "word string, vector array<float>"
    )
    ngrams_df = spark.range(1).select(
        ngrams(F.split(F.concat(F.lit("a b c "), "id"), " "), 1, 3).alias("tokens")
    )
    assert WordVectors(vectors_df).embed(ngrams_df, "tokens").select(
        "vector"
    ).first().vector == [1, 2]


@pytest.mark.parametrize("dimension", [1, 101])
def test_mean_item_vectors(spark, either_size, dimension):
    x_vector, y_vector = np.random.default_rng(0).normal(size=(2, dimension))
    items_df = create_local_dataframe(
        spark,
        [("x", x_vector.tolist()), ("y", y_vector.tolist())],
        "item string, vector array<double>",
    )
    df = create_local_dataframe(
        spark,
        [(1, "x"), (1, "x"), (1, "y"), (1, "?"), (2, None)],
        "key int, item string",
    )
    first, second = collect_sorted_rows(
        mean_item_vectors(df, ["key"], "item", items_df)
    )
    assert first == (1, 4, 3, pytest.approx(((2 * x_vector + y_vector) / 3).tolist()))
    assert second == (2, 1, 0, None)


def test_tfidf_matches_reference_values(spark):
    texts = [
        "first document.",
        "second second document.",
        "third one",
        "first document?",
    ]
    corpus_df = create_local_dataframe(
        spark, enumerate(texts), "id int, text string"
    ).select("id", count_terms(tokenize("text")).alias("terms"))
    weights = [
        weight for _, _, weight in collect_sorted_rows(tfidf_matrix(corpus_df, "id"))
    ]
    assert weights == pytest.approx(
        [
            0.629228,
            0.777221,
            0.304035,
            0.952661,
            0.707107,
            0.707107,
            0.629228,
            0.777221,
        ],
        abs=1e-6,
    )


@pytest.mark.parametrize("limit", [0, 200])
def test_term_weights_are_independent_of_broadcast_threshold(spark, limit):
    rng = random.Random(3)
    texts = [
        "",
        *(
            " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(12))
            for _ in range(60)
        ),
    ]
    texts_df = create_local_dataframe(spark, enumerate(texts), "id int, text string")
    corpus = materialize(texts_df.withColumn("terms", count_terms(tokenize("text"))))

    def compute_weights():
        return tfidf_matrix(corpus.frame, "id", 2), vectorize_terms(
            corpus.frame, "id", materialize(build_vocabulary(corpus, 2))
        )

    expected_dfs = compute_weights()
    with session_settings(spark, {BROADCAST_BYTES.key: str(limit)}):
        for actual_df, expected_df in zip(compute_weights(), expected_dfs):
            assert_same_rows(actual_df, expected_df)


def test_projection_matches_numpy_svd(spark):
    points = np.random.default_rng(4).normal(size=(200, 5)) * [1, 5, 2, 0, 3] + 1e6
    centred = points - points.mean(axis=0)
    axes = np.array(
        [
            axis * np.sign(axis[np.abs(axis).argmax()])
            for axis in np.linalg.svd(centred)[2][:2]
        ]
    )
    points_df = create_local_dataframe(
        spark, enumerate(points.tolist()), "id int, vector array<double>"
    ).repartition(5)
    assert np.array(collect_sorted_rows(project_2d(points_df)))[:, 1:] == pytest.approx(
        centred @ axes.T, abs=1e-6
    )
    assert collect_sorted_rows(
        project_2d(
            create_local_dataframe(spark, [(1, [3.0])], "id int, vector array<double>")
        )
    ) == [(1, 0, 0)]


@pytest.mark.parametrize(
    ("count", "share", "size"), [(0, 0.2, 0), (1, 0.2, 1), (30, 0.1, 3), (101, 0.2, 21)]
)
def test_holdout_is_exact_and_independent_of_partitioning(spark, count, share, size):
    split = collect_sorted_rows(
        exact_holdout_split(spark.range(count), "id", share, seed=1)
    )
    assert sum(row[1] == "validation" for row in split) == size
    assert split == collect_sorted_rows(
        exact_holdout_split(spark.range(count).repartition(3), "id", share, seed=1)
    )


def test_random_split_respects_probabilities_and_seed(spark):
    probabilities = {"a": 0.75, "b": 0.125, "c": 0.125}
    rows = collect_sorted_rows(
        spark.range(10_000).select(
            *(
                random_split("id", probabilities, seed).alias(f"s{seed}")
                for seed in (1, 2)
            )
        )
    )
    fractions = {
        name: count / len(rows)
        for name, count in Counter(row[0] for row in rows).items()
    }
    assert fractions == pytest.approx(probabilities, abs=0.02)
    assert sum(first != second for first, second in rows) > 3000
    with pytest.raises(ValueError, match="add up"):
        random_split("id", {"a": 0.5}, 1)


def test_sample_counts_are_proportional_to_weights(spark):
    candidates = materialize(
        create_local_dataframe(
            spark, [("a", 1), ("b", 3), ("c", 4)], "id string, size int"
        )
    )
    sampled_df = sample_weighted(spark.range(800), candidates, "size", 10, seed=1)
    assert dict(
        collect_sorted_rows(sampled_df.groupBy("other").count())
    ) == pytest.approx({"a": 1000, "b": 3000, "c": 4000}, rel=0.1)


def test_null_counts_and_distinct_estimates(spark):
    df = create_local_dataframe(
        spark,
        [("", float("nan")), (None, 1.0), ("a", None), ("A", 1.0)],
        "text string, number double",
    )
    assert collect_sorted_rows(count_nulls(df)) == [("number", 2), ("text", 1)]
    assert collect_sorted_rows(estimate_distinct_counts(df.union(df), ["text"])) == [
        ("text", 8, 3)
    ]
    high_cardinality_stats = estimate_distinct_counts(
        spark.range(200_000), ["id"]
    ).first()
    assert high_cardinality_stats.distinct_estimate == pytest.approx(200_000, rel=0.05)
