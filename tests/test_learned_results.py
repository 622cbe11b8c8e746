"""Check invariants of queries whose expected results cannot be expressed in SQL."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfkin.arrays import normalize_rows
from shelfkin.plans import (
    invoices_sql,
    products,
    products_sql,
    trips,
    trips_sql,
)
from tests.comparison import collect_sorted_rows, run_sql


def query_records(sql, data_dir):
    return run_sql(sql, data_dir).to_pylist()


def count_frequent_words(sentences):
    return {
        word: count
        for word, count in Counter(
            word for words in sentences for word in words
        ).items()
        if count >= 5
    }


def assert_valid_vectors(vectors):
    assert (
        vectors.shape[1] == 100
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )


def assert_pooled(token_lists, vectors, vocabulary):
    """Assert that each vector depends only on its in-vocabulary tokens and is zero exactly when there are none."""
    vector_by_tokens = {}
    for tokens, vector in zip(token_lists, vectors):
        known_tokens = tuple(sorted(token for token in tokens if token in vocabulary))
        assert len(vector) == 100 and any(vector) == bool(known_tokens)
        assert vector_by_tokens.setdefault(known_tokens, vector) == vector


def load_purchase_histories(data_dir):
    purchases_by_customer = defaultdict(list)
    for row in query_records(
        f"{invoices_sql.PURCHASE_SEQUENCES} ORDER BY purchase_no", data_dir
    ):
        purchases_by_customer[row["customer_id"]].append(row["stock_code"])
    return purchases_by_customer


def test_cooccurring_description_words_have_more_similar_embeddings(spark, small_dir):
    sentences = [
        row["description_preprocessed"]
        for row in query_records(products_sql.PRODUCT_TOKEN_FEATURES, small_dir)
    ]
    words, counts, vectors = zip(
        *collect_sorted_rows(products.train_description_model(spark, small_dir))
    )
    assert dict(zip(words, counts)) == count_frequent_words(sentences)
    assert_valid_vectors(np.array(vectors))

    centred_vectors = dict(
        zip(words, normalize_rows(vectors - np.mean(vectors, axis=0)))
    )
    cooccurring_pairs = {
        pair
        for tokens in sentences
        for pair in combinations(sorted(set(tokens) & set(words)), 2)
    }
    other_pairs = set(combinations(words, 2)) - cooccurring_pairs
    assert (
        np.mean([centred_vectors[a] @ centred_vectors[b] for a, b in cooccurring_pairs])
        > np.mean([centred_vectors[a] @ centred_vectors[b] for a, b in other_pairs])
        + 0.05
    )


def test_daily_recommendations_match_cosine_ranking_of_output_vectors(spark, small_dir):
    (
        stock_codes,
        token_lists,
        known_counts,
        vectors,
        recommendations,
        scores,
        versions,
    ) = zip(*collect_sorted_rows(products.daily_recommendation_run(spark, small_dir)))
    vocabulary = count_frequent_words(token_lists)
    assert list(known_counts) == [
        sum(token in vocabulary for token in tokens) for tokens in token_lists
    ] and set(versions) == {1}
    assert_pooled(token_lists, vectors, vocabulary)
    similarities = np.round(
        normalize_rows(np.array(vectors)) @ normalize_rows(np.array(vectors)).T, 6
    ) * (1 - np.eye(len(stock_codes)))
    for row, actual_codes, actual_scores in zip(similarities, recommendations, scores):
        top_indices = [i for i in np.argsort(-row, kind="stable")[:5] if row[i] > 0]
        assert (actual_codes, actual_scores) == (
            [stock_codes[i] for i in top_indices],
            row[top_indices].tolist(),
        )


def test_word_token_experiment_returns_one_pooled_embedding_per_product(
    spark, small_dir
):
    rows = products.word_token_experiment(spark, small_dir).collect()
    sold_products = query_records(
        "SELECT DISTINCT stock_code, description FROM invoice_lines WHERE stock_code || description NOTNULL",
        small_dir,
    )
    assert sorted(row.stock_code for row in rows) == sorted(
        {row["stock_code"] for row in sold_products}
    )
    assert {(row.stock_code, row.description) for row in rows} <= {
        tuple(row.values()) for row in sold_products
    }
    vector_sums = [
        np.round(np.multiply(row.embedding, len(row.text_sw_removed)), 9).tolist()
        for row in rows
    ]
    assert_pooled(
        [row.text_sw_removed for row in rows],
        vector_sums,
        count_frequent_words(row.text_sw_removed for row in rows),
    )


def test_held_out_products_do_not_leak_into_vocabulary(spark, small_dir):
    _, token_lists, splits, known_counts, vectors = zip(
        *collect_sorted_rows(products.holdout_embedding_experiment(spark, small_dir))
    )
    assert splits.count("validation") == math.ceil(len(splits) / 5)
    vocabulary = count_frequent_words(
        tokens for tokens, split in zip(token_lists, splits) if split == "train"
    )
    assert list(known_counts) == [
        sum(token in vocabulary for token in tokens) for tokens in token_lists
    ]
    assert_pooled(token_lists, vectors, vocabulary)


def test_cooccurring_words_are_closer_in_2d_projection(spark, small_dir):
    sentences = [
        row["description_preprocessed"]
        for row in query_records(products_sql.PRODUCT_TOKEN_FEATURES, small_dir)
    ]
    coordinates = {
        row.word: complex(row.x, row.y)
        for row in products.description_word_map(spark, small_dir).collect()
    }
    assert coordinates.keys() == count_frequent_words(sentences).keys()
    cooccurring_pairs = [
        pair
        for tokens in sentences
        for pair in combinations(coordinates.keys() & tokens, 2)
    ]
    mean_cooccurring_distance, mean_overall_distance = (
        np.mean([abs(coordinates[a] - coordinates[b]) for a, b in pairs])
        for pairs in (cooccurring_pairs, combinations(coordinates, 2))
    )
    assert mean_cooccurring_distance < 0.9 * mean_overall_distance


def test_duplicate_trips_are_assigned_to_same_split(spark, small_dir):
    rows = collect_sorted_rows(trips.trip_splits(spark, small_dir))
    valid_trips = query_records(
        f"SELECT trip_id, trip_distance, fare_amount {trips_sql.VALID_TRIPS} ORDER BY ALL",
        small_dir,
    )
    assert [row[:3] for row in rows] == [tuple(row.values()) for row in valid_trips]
    assert (
        len({(row[0], row[3]) for row in rows})
        == len({row[0] for row in rows})
        < len(rows)
    )


@pytest.mark.parametrize(
    "plan",
    [trips.train_fare_model, trips.train_fare_model_with_lookups],
    ids=["linear", "boosted"],
)
def test_fare_models_beat_mean_baseline_on_test_split(spark, small_dir, plan):
    _, splits, fares, predictions = map(
        np.array, zip(*collect_sorted_rows(plan(spark, small_dir)))
    )
    assert len(fares) == len(run_sql(trips_sql.VALID_TRIPS, small_dir))
    test_mask = splits == "test"
    assert np.linalg.norm((predictions - fares)[test_mask]) < 0.8 * np.linalg.norm(
        fares[test_mask] - fares[splits == "train"].mean()
    )
