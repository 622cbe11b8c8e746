import math

import numpy as np
import pytest

from shelfkin.llm import bit_sliced_search
from shelfkin.llm.bit_sliced_search import build_index
from shelfkin.runtime import create_local_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import with_clashing_columns


def make_embeddings_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_search(queries, rows, limit):
    def quantized_dot(left, right):
        return sum(
            math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(left, right)
        )

    expected = []
    for query_id, query in queries:
        top_k = sorted(
            (-quantized_dot(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:limit]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("dimension", "spread"),
    [(64, 0.2), (21, 3000), (3, 0.001)],
    ids=["usual", "wide", "ties"],
)
def test_search_matches_brute_force(spark, monkeypatch, dimension, spread):
    monkeypatch.setattr(bit_sliced_search, "BLOCK_VALUES", 4096)
    vectors = np.random.default_rng(0).normal(size=(900, dimension)) * spread
    vectors[::3], vectors[10] = vectors[0], 0
    rows = list(enumerate(vectors.tolist()))
    result_df = build_index(make_embeddings_df(spark, rows)).search(
        make_embeddings_df(spark, rows[::10]), limit=10
    )
    assert collect_sorted_rows(result_df) == brute_force_search(rows[::10], rows, 10)


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (-5, [1.0, -2.0]),
        (1, []),
        (2, [0.5]),
        (3, [-0.0001] * 3000),
        (4, [1.0, -2.0]),
        (5, [1e9, 0.0]),
    ]
    ignored_rows = [
        (None, [1.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (2, [0.25]),
    ]
    df = with_clashing_columns(make_embeddings_df(spark, valid_rows * 2 + ignored_rows))
    assert collect_sorted_rows(
        build_index(df).search(df, limit=10)
    ) == brute_force_search(valid_rows, valid_rows, 10)


def test_clamps_overflowing_scores_to_long_range(spark):
    df = make_embeddings_df(spark, [(1, [1e30]), (2, [1e12]), (3, [-1e30]), (4, [0.0])])
    result_df = build_index(df).search(df.where("vec_id = 1"), limit=3)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 4, 0),
        (1, 3, 3, -(2**63)),
    ]


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    for corpus_df, queries_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert build_index(corpus_df).search(queries_df, limit=3).collect() == []
