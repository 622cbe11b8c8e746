import numpy as np
import pytest

from shelfkin.search.neighbours import nearest, nearest_neighbours
from shelfkin.search.rules import MatchRule
from tests.comparison import collect_sorted_rows
from tests.test_neighbours import brute_force_search, sparse

RULE = MatchRule(limit=None, threshold=0.8, exclude_self=True)


@pytest.mark.parametrize("one_frame", [True, False])
def test_vectors_with_common_terms_are_not_replicated_per_pair(
    spark, as_if_large, shuffled_bytes, one_frame
):
    points = np.random.default_rng(0).random((200, 40)) ** 2
    vectors_df = sparse(spark, points)
    matches_df = (
        nearest_neighbours(vectors_df, RULE)
        if one_frame
        else nearest(vectors_df, vectors_df, RULE)
    )
    assert (
        collect_sorted_rows(matches_df)
        == brute_force_search(points, points, RULE)
        != []
    )
    assert shuffled_bytes() < 30 * points.nbytes


def test_vectors_with_rare_terms_are_joined_by_term(spark, as_if_large, stored_columns):
    points = np.kron(np.eye(30), np.ones((2, 3))) * np.random.default_rng(0).random(
        (60, 90)
    )
    assert (
        collect_sorted_rows(nearest_neighbours(sparse(spark, points), RULE))
        == brute_force_search(points, points, RULE)
        != []
    )
    assert not any("postings" in columns for columns in stored_columns)
