import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfkin.arrays import to_vectors
from shelfkin.search import blocks
from shelfkin.search.neighbours import nearest
from tests.comparison import collect_sorted_rows
from tests.test_neighbours import (
    RULES,
    brute_force_search,
    make_clustered_points,
    dense,
    rule_name,
    with_edge_cases,
)


@pytest.mark.parametrize("rule", [rule for rule in RULES if rule.limit], ids=rule_name)
def test_chunked_broadcast_search_matches_brute_force(spark, rule):
    points = with_edge_cases(make_clustered_points(40_000))
    matches_df = nearest(dense(spark, points[:20]), dense(spark, points), rule)
    assert collect_sorted_rows(matches_df) == brute_force_search(
        points[:20], points, rule
    )


def test_peak_memory_does_not_grow_with_corpus_size():
    def measure_peak_memory(corpus_size):
        points = np.random.default_rng(0).standard_normal((corpus_size, 32), np.float32)
        corpus = pa.table({"id": np.arange(corpus_size), "vector": to_vectors(points)})
        tracemalloc.start()
        try:
            queries = blocks.prepare(corpus["vector"][:100], RULES[0])
            blocks.search_in_chunks(pa.array(range(100)), queries, corpus, RULES[0])
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(200_000) < 1.2 * measure_peak_memory(20_000)
