from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelfkin.runtime import TILE_ROWS
from shelfkin.search import cells
from shelfkin.search.neighbours import nearest, nearest_neighbours
from shelfkin.search.rules import MatchRule
from tests.comparison import collect_sorted_rows
from tests.conftest import session_settings
from tests.test_neighbours import brute_force_search, dense


@pytest.mark.parametrize("metric", ["euclidean", "cosine"])
def test_unprunable_vectors_are_not_replicated_per_tile(
    spark, as_if_large, shuffled_bytes, metric
):
    points = np.random.default_rng(0).normal(size=(400, 128))
    rule = MatchRule(metric, threshold=None)
    matches_df = nearest_neighbours(dense(spark, points), rule)
    assert collect_sorted_rows(matches_df) == brute_force_search(
        points, points, replace(rule, exclude_self=True)
    )
    assert shuffled_bytes() < 10 * points.nbytes


def test_query_assigned_to_empty_tile_keeps_its_matches(spark, as_if_large):
    points = np.random.default_rng(1).normal(size=(60, 4))
    rule = MatchRule("euclidean", threshold=None)
    with session_settings(spark, {TILE_ROWS.key: "1"}):
        matches_df = nearest(dense(spark, points[:30]), dense(spark, points[45:]), rule)
        assert collect_sorted_rows(matches_df) == brute_force_search(
            points[:30], points[45:], rule
        )


def test_matches_of_query_without_duplicates_are_shuffled_once(
    spark, as_if_large, shuffled_bytes
):
    points = np.random.default_rng(2).normal(size=(300, 3))
    rule = MatchRule(limit=299, threshold=None)
    matches = collect_sorted_rows(nearest_neighbours(dense(spark, points), rule))
    assert matches == brute_force_search(
        points, points, replace(rule, exclude_self=True)
    )
    assert shuffled_bytes() < 30 * len(matches)


def test_outlier_does_not_force_full_cell_scan():
    rng = np.random.default_rng(3)
    centroids = 10 * np.eye(4)
    cell_ids = np.arange(400) % 4
    members, queries = centroids[cell_ids] + rng.normal(size=(2, 400, 4)) / 4
    members[:4] = centroids[[1, 2, 3, 0]]
    centroid_distances = np.linalg.norm(members - centroids[cell_ids], axis=1)
    layout = cells._CellLayout(
        centroids, centroid_distances[:4], np.zeros(4, int), np.ones(4, int)
    )
    queries = queries[cell_ids == 0]
    comparison_counts = np.zeros((100, 400), int)
    assignments = pa.table({"cell": cell_ids, "gap": centroid_distances})
    rule = MatchRule("euclidean", threshold=2)
    for query_indices, member_indices in cells._iter_candidate_groups(
        queries, np.full(100, rule.floor), assignments, layout, rule
    ):
        comparison_counts[np.ix_(query_indices, member_indices)] += 1
    assert (
        comparison_counts[np.linalg.norm(queries[:, None] - members, axis=2) <= 2] == 1
    ).all()
    assert comparison_counts.sum(axis=1).max() <= 103
