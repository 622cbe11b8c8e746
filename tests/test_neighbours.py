"""Tests comparing each vector search code path with a brute-force reference."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from shelfkin.arrays import to_vectors, normalize_rows
from shelfkin.operators.projection import project_2d
from shelfkin.runtime import BROADCAST_BYTES, create_local_dataframe
from shelfkin.search import blocks
from shelfkin.search.cells import CellIndex
from shelfkin.search.neighbour_map import neighbour_map
from shelfkin.search.neighbours import (
    nearest,
    nearest_approximately,
    nearest_neighbours,
    score_matrix,
)
from shelfkin.search.recommend import (
    SIMILAR_ITEMS,
    refresh_similar_items,
    similar_items,
)
from shelfkin.search.rules import MatchRule
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.conftest import LARGE_INPUT_CONF, session_settings

RULES = [
    SIMILAR_ITEMS,
    MatchRule(limit=6, threshold=None),
    MatchRule(limit=None, threshold=0.8, exclude_self=True),
    MatchRule("euclidean", limit=2, threshold=None, exclude_self=True),
    MatchRule("squared_euclidean", limit=3, threshold=4),
]


def rule_name(rule):
    return f"{rule.metric}-{rule.limit}-{rule.threshold}"


def make_clustered_points(count, dimension=8, seed=0):
    rng = np.random.default_rng(seed)
    centres = 2 * rng.normal(size=(12, dimension))
    return (
        centres[rng.integers(12, size=count)] + rng.normal(size=(count, dimension)) / 2
    )


def with_edge_cases(points):
    """Return a copy with every third row identical and a few rows set to zero, scaled or negated vectors."""
    points = points.copy()
    points[::3], points[[4, 7]], points[10], points[13] = (
        points[0],
        0,
        3 * points[1],
        -points[1],
    )
    return points


def make_word_count_vectors(count):
    rng = np.random.default_rng(1)
    counts = rng.poisson(2 / np.arange(1, 41), size=(count, 40)).astype(float)
    return np.abs(with_edge_cases(counts))


def dense(spark, points):
    return create_local_dataframe(
        spark, enumerate(points.tolist()), "id bigint, vector array<double>"
    ).repartition(3)


def sparse(spark, points):
    vectors = [
        [(f"t{term}", row[term]) for term in np.flatnonzero(row)[::-1]]
        for row in points
    ]
    return create_local_dataframe(
        spark,
        enumerate(vectors),
        "id bigint, vector array<struct<term:string,weight:double>>",
    ).repartition(3)


def brute_force_search(queries, corpus, rule):
    expected = []
    unit_vectors = normalize_rows(corpus)
    for query_id, query in enumerate(queries):
        squared_distances = np.square(corpus - query).sum(axis=1)
        scores_by_metric = {
            "cosine": unit_vectors @ normalize_rows(query[None])[0],
            "euclidean": np.sqrt(squared_distances),
            "squared_euclidean": squared_distances,
        }
        scores = np.round(scores_by_metric[rule.metric], 6)
        ranked_ids = np.argsort(-rule.sign * scores, kind="stable")
        ranked_ids = ranked_ids[
            rule.accepts(scores[ranked_ids])
            & ((ranked_ids != query_id) | (not rule.exclude_self))
        ][: rule.limit]
        expected += [
            (query_id, rank, int(match_id), float(scores[match_id]))
            for rank, match_id in enumerate(ranked_ids, 1)
        ]
    return expected


@pytest.mark.parametrize("rule", RULES, ids=rule_name)
def test_dense_search(spark, either_size, rule):
    points = with_edge_cases(make_clustered_points(240))
    assert collect_sorted_rows(
        nearest(dense(spark, points), dense(spark, points), rule)
    ) == brute_force_search(points, points, rule)


@pytest.mark.parametrize(
    "rule", [*RULES, MatchRule(), MatchRule(limit=None, threshold=1)], ids=rule_name
)
def test_sparse_search(spark, either_size, rule):
    points = make_word_count_vectors(120)
    matches_df = nearest(sparse(spark, points[:90]), sparse(spark, points), rule)
    assert collect_sorted_rows(matches_df) == brute_force_search(
        points[:90], points, rule
    )


@pytest.mark.parametrize(
    "rule",
    [SIMILAR_ITEMS, MatchRule(limit=None, threshold=0.6, exclude_self=True)],
    ids=rule_name,
)
def test_sparse_self_search_with_many_terms_per_vector(spark, as_if_large, rule):
    points = np.abs(
        with_edge_cases(
            np.random.default_rng(2)
            .poisson(np.linspace(1, 0.1, 90), size=(150, 90))
            .astype(float)
        )
    )
    assert collect_sorted_rows(
        nearest_neighbours(sparse(spark, points), rule)
    ) == brute_force_search(points, points, rule)


@pytest.mark.parametrize("rule", RULES, ids=rule_name)
def test_small_query_set_against_large_corpus(spark, rule):
    points = with_edge_cases(make_clustered_points(240))
    with session_settings(spark, {BROADCAST_BYTES.key: "2000"}):
        matches_df = nearest(dense(spark, points[:15]), dense(spark, points), rule)
        assert collect_sorted_rows(matches_df) == brute_force_search(
            points[:15], points, rule
        )


@pytest.mark.parametrize("rule", RULES, ids=rule_name)
@pytest.mark.parametrize(("scale", "offset"), [(1, 0), (1e-4, 0), (1, 1e4)])
def test_large_block_search_handles_scaled_and_offset_vectors(rule, scale, offset):
    points = make_clustered_points(8192) * scale + offset
    points[:30] = with_edge_cases(points[:30])
    ids = pa.array(range(len(points)))
    vectors = to_vectors(points)
    query_slice = slice(300 if rule.limit else 60)
    batches = blocks.CorpusBlock(ids, vectors, rule).search(
        ids[query_slice], blocks.prepare(vectors[query_slice], rule)
    )
    rows = pa.Table.from_batches(batches).filter(pc.field("query_id") < 60).to_pylist()
    assert [tuple(row.values()) for row in rows] == brute_force_search(
        points[:60], points, rule
    )


@pytest.mark.parametrize("frame", [dense, sparse])
def test_score_matrix_keeps_zero_scores(spark, either_size, frame):
    points = make_word_count_vectors(90)
    expected = brute_force_search(
        points, points[:50], MatchRule(limit=None, threshold=None)
    )
    scores_df = score_matrix(
        frame(spark, points), frame(spark, points[:50]), "cosine", decimals=6
    )
    assert collect_sorted_rows(scores_df) == sorted(
        (query_id, match_id, score) for query_id, _, match_id, score in expected
    )


def test_search_supports_struct_query_ids(spark, either_size):
    points = make_clustered_points(50)
    rule = MatchRule()
    queries_df = dense(spark, points).selectExpr(
        "struct(id, timestamp_seconds(id) AS at, 'x' AS tag) AS id", "vector"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        matches_df = nearest(queries_df, dense(spark, points), rule)
        actual_df = matches_df.selectExpr(
            "unix_seconds(query_id.at)", "match_rank", "match_id", "score"
        )
        assert collect_sorted_rows(actual_df) == brute_force_search(
            points, points, rule
        )


def test_empty_queries_or_corpus_return_no_matches(spark, either_size):
    non_empty_df = dense(spark, make_clustered_points(20))
    empty_df = dense(spark, make_clustered_points(0))
    for search in (nearest, nearest_approximately):
        assert (
            collect_sorted_rows(search(non_empty_df, empty_df, MatchRule()))
            == collect_sorted_rows(search(empty_df, non_empty_df, MatchRule()))
            == []
        )


def test_approximate_search_tunes_to_target_recall_on_unclustered_data(spark):
    points = np.random.default_rng(5).normal(size=(2500, 12))
    matches = collect_sorted_rows(
        nearest_approximately(
            dense(spark, points), dense(spark, points), SIMILAR_ITEMS, recall=0.95
        )
    )
    exact_pairs = {
        (query_id, match_id)
        for query_id, _, match_id, _ in brute_force_search(
            points, points, SIMILAR_ITEMS
        )
    }
    assert (
        0.93
        < len(
            exact_pairs & {(query_id, match_id) for query_id, _, match_id, _ in matches}
        )
        / len(exact_pairs)
        < 1
    )
    unit_vectors = normalize_rows(points)
    assert all(
        math.isclose(
            score, unit_vectors[query_id] @ unit_vectors[match_id], abs_tol=1e-6
        )
        for query_id, _, match_id, score in matches
    )


def test_incremental_refresh_matches_full_recompute(spark):
    before = with_edge_cases(make_clustered_points(150))
    after = np.r_[before, make_clustered_points(20, seed=9)]
    after[[0, 2, 4]], after[5] = make_clustered_points(3, seed=8), 0
    items_df = dense(spark, after).where("id <> 3")
    changed_ids_df = create_local_dataframe(
        spark,
        [(item_id,) for item_id in (0, 2, 3, 4, 5, *range(150, 170))],
        "id bigint",
    )
    assert_same_rows(
        refresh_similar_items(
            similar_items(dense(spark, before)), items_df, changed_ids_df
        ),
        similar_items(items_df),
    )


def test_neighbour_map_preserves_more_neighbours_than_linear_projection(spark):
    points = make_clustered_points(720, dimension=20)
    rule = MatchRule(limit=30, threshold=None, exclude_self=True)
    neighbours = {(row[0], row[2]) for row in brute_force_search(points, points, rule)}

    def compute_neighbour_recall(projection_df):
        coords = np.array(collect_sorted_rows(projection_df))[:, 1:]
        projected_neighbours = {
            (row[0], row[2])
            for row in brute_force_search(
                coords, coords, replace(rule, metric="euclidean")
            )
        }
        return len(neighbours & projected_neighbours) / len(neighbours)

    assert (
        compute_neighbour_recall(neighbour_map(dense(spark, points)))
        > compute_neighbour_recall(project_2d(dense(spark, points))) + 0.05
    )


def test_neighbour_map_is_independent_of_size_thresholds(spark):
    points_df = dense(spark, make_clustered_points(90))
    expected = np.array(collect_sorted_rows(neighbour_map(points_df, epochs=2)))
    with session_settings(spark, LARGE_INPUT_CONF):
        assert np.array(
            collect_sorted_rows(neighbour_map(points_df, epochs=2))
        ) == pytest.approx(expected, abs=1e-4)


def test_search_deduplicates_query_vectors(spark, as_if_large, monkeypatch):
    searched_dfs = []
    original_search = CellIndex.search_other_cells
    monkeypatch.setattr(
        CellIndex,
        "search_other_cells",
        lambda self, df: searched_dfs.append(df) or original_search(self, df),
    )
    points = make_clustered_points(4).repeat(30, axis=0)
    assert collect_sorted_rows(
        nearest_neighbours(dense(spark, points), SIMILAR_ITEMS)
    ) == brute_force_search(points, points, SIMILAR_ITEMS)
    assert [df.count() for df in searched_dfs] == [4]


@pytest.mark.parametrize(
    ("vector", "message"),
    [([1.0], "dimensions"), ([math.nan] * 8, "finite"), (None, "present")],
)
def test_search_rejects_invalid_vectors(spark, vector, message):
    queries_df = create_local_dataframe(
        spark, [(1, vector)], "id bigint, vector array<double>"
    )
    with pytest.raises(Exception, match=message):
        nearest(
            queries_df, dense(spark, make_clustered_points(5)), MatchRule()
        ).collect()


@pytest.mark.parametrize("settings", [{"metric": "manhattan"}, {"limit": 0}])
def test_match_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MatchRule(**settings)
