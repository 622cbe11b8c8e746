"""Tests for text similarity and the persistent search index."""

import pytest

from shelfkin.operators.pooling import WordVectors
from shelfkin.runtime import create_local_dataframe, materialize
from shelfkin.search import neighbours
from shelfkin.search.index import SearchIndex
from shelfkin.search.representations import representation
from shelfkin.search.rules import MatchRule
from shelfkin.search.texts import (
    pair_scores,
    join_text_pairs,
    text_score_matrix,
    top_matches,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.conftest import LARGE_INPUT_CONF, session_settings


def texts(spark, *values, first_id=0):
    return create_local_dataframe(
        spark, enumerate(values, first_id), "id bigint, text string"
    )


def make_word_vector_representation(spark, dimension=2):
    padding = [0] * (dimension - 2)
    vectors_df = create_local_dataframe(
        spark,
        [("red", [1, 0, *padding]), ("mug", [0, 2, *padding])],
        "word string, vector array<float>",
    )
    return representation("word_vectors", word_vectors=WordVectors(vectors_df))


def test_top_matches_finds_duplicates_and_excludes_self_matches(spark):
    matches_df = top_matches(
        texts(spark, "first document.", "third one", None, "First document?"),
        None,
        representation("tfidf"),
    )
    assert collect_sorted_rows(matches_df) == [(0, 1, 3, 1.0), (3, 1, 0, 1.0)]


def test_top_matches_supports_corpora_with_different_id_types(spark):
    string_id_df = create_local_dataframe(
        spark, [("x", "red mug"), ("y", "mug red")], "id string, text string"
    )
    matches_df = top_matches(
        texts(spark, "red mug"),
        string_id_df,
        representation("tfidf", ngram_range=(2, 2)),
        MatchRule(threshold=None),
    )
    assert collect_sorted_rows(matches_df) == [(0, 1, "x", 1.0), (0, 2, "y", 0.0)]


def test_single_corpus_score_matrix_applies_min_doc_freq(spark):
    scores_df = text_score_matrix(
        texts(spark, "red red rare", "red"),
        None,
        representation("bow", min_doc_freq=2),
        "euclidean",
    )
    assert collect_sorted_rows(scores_df) == [
        (0, 0, 0),
        (0, 1, 1),
        (1, 0, 1),
        (1, 1, 0),
    ]


def test_text_pairs_are_joined_by_position(spark):
    pairs_df = join_text_pairs(
        texts(spark, "red", None, "red"), texts(spark, "mug", "mug", "red red")
    )
    assert collect_sorted_rows(
        pair_scores(
            pairs_df, make_word_vector_representation(spark), "squared_euclidean"
        )
    ) == [(0, 5), (1, None), (2, 0)]
    for right_df in (
        texts(spark, "a"),
        texts(spark, "a", "b", first_id=1),
        texts(spark, "a", "b").union(texts(spark, "a")),
    ):
        with pytest.raises(ValueError, match="same positions"):
            join_text_pairs(texts(spark, "a", "b"), right_df)


@pytest.mark.parametrize("name", ["word_vectors", "encoder", "nonsense"])
def test_rejects_unknown_or_incomplete_representation(name):
    with pytest.raises(ValueError, match=name):
        representation(name)


def test_appending_to_reopened_index_matches_full_build(spark, warehouse):
    full_index = SearchIndex(warehouse.table("whole"))
    full_index.append(
        texts(spark, "red", None, "red", "mug", "zzz"),
        make_word_vector_representation(spark),
    )
    SearchIndex(warehouse.table("grown")).append(
        texts(spark, "red", None, "red"), make_word_vector_representation(spark)
    )
    incremental_index = SearchIndex(warehouse.table("grown"))
    incremental_index.append(texts(spark, "mug", "zzz", first_id=3))
    assert_same_rows(incremental_index.entries(), full_index.entries())
    assert (incremental_index.size, incremental_index.metric) == (4, "cosine")


def test_limit_and_threshold_can_be_disabled_independently(spark, warehouse):
    index = SearchIndex(warehouse.table("texts"))
    index.append(
        texts(spark, "mug", "red", "red", "red mug"),
        make_word_vector_representation(spark),
        "euclidean",
    )
    version = index.table.snapshot().version

    def collect_matches(**search_options):
        return [
            row[2:]
            for row in collect_sorted_rows(
                index.search(
                    texts(spark, "red", None), columns=["id"], **search_options
                )
            )
        ]

    assert collect_matches(limit=1) == [(1, 0)]
    assert collect_matches(limit=None, threshold=1.25) == [(1, 0), (2, 0), (3, 1.25)]
    assert (
        collect_matches(limit=9, threshold=None)
        == collect_matches(limit=None, threshold=None)
        == [(1, 0), (2, 0), (3, 1.25), (0, 5)]
    )
    assert index.table.snapshot().version == version


def test_repeated_searches_include_newly_appended_entries(
    spark, warehouse, either_size
):
    index = SearchIndex(warehouse.table("texts"))
    index.append(texts(spark, "red"), make_word_vector_representation(spark))
    assert [index.search(texts(spark, word)).count() for word in ("red", "mug")] == [
        1,
        0,
    ]
    SearchIndex(warehouse.table("texts")).append(texts(spark, "mug", first_id=1))
    assert index.search(texts(spark, "mug")).count() == 1


def test_reopened_index_searches_stored_cells_without_refitting_centroids(
    spark, warehouse, monkeypatch
):
    documents = [
        " ".join(["red"] * red_count + ["mug"] * mug_count)
        for red_count in range(1, 9)
        for mug_count in range(8)
    ]
    SearchIndex(warehouse.table("texts")).append(
        texts(spark, *documents[:9]), make_word_vector_representation(spark)
    )
    SearchIndex(warehouse.table("texts")).append(
        texts(spark, *documents[9:], first_id=9)
    )
    expected = collect_sorted_rows(
        SearchIndex(warehouse.table("texts")).search(texts(spark, *documents))
    )
    assert warehouse.read("texts").select("cell").distinct().count() > 4

    monkeypatch.delattr(neighbours, "fit_centres")
    with session_settings(spark, LARGE_INPUT_CONF):
        assert (
            collect_sorted_rows(
                SearchIndex(warehouse.table("texts")).search(texts(spark, *documents))
            )
            == expected
        )


def test_stop_word_dataframe_is_stored_with_index(spark, warehouse):
    bow_representation = representation(
        "bow",
        stop_words=materialize(
            create_local_dataframe(spark, [("red",)], "stopword string")
        ),
    )
    SearchIndex(warehouse.table("texts")).append(
        texts(spark, "red mug"), bow_representation
    )
    assert collect_sorted_rows(
        SearchIndex(warehouse.table("texts")).search(
            texts(spark, "red red mug"), columns=[]
        )
    ) == [(0, 1, 1)]


def test_term_weights_are_frozen_after_initial_build(spark, warehouse):
    SearchIndex(warehouse.table("texts")).append(
        texts(spark, "red mug", "cup"), representation("tfidf")
    )
    index = SearchIndex(warehouse.table("texts"))
    index.append(texts(spark, "new cup", "new", first_id=2))
    assert collect_sorted_rows(
        index.search(texts(spark, "cup", "new"), columns=["text"])
    ) == [
        (0, 1, "cup", 1),
        (0, 2, "new cup", 1),
    ]


def test_changing_metric_or_dimension_requires_clearing_index(spark, warehouse):
    index = SearchIndex(warehouse.table("texts"))
    index.append(texts(spark, "red"), make_word_vector_representation(spark))
    with pytest.raises(ValueError, match="metric"):
        index.append(texts(spark, "mug"), metric="euclidean")
    with pytest.raises(ValueError, match="dimension"):
        index.append(
            texts(spark, "mug"), make_word_vector_representation(spark, dimension=3)
        )

    index.clear()
    assert (
        index.size
        == index.entries().count()
        == spark.table(index.table.name).count()
        == 0
    )
    with pytest.raises(LookupError):
        index.search(texts(spark, "red"))
    index.append(texts(spark, "mug mug"), representation("bow"), "euclidean")
    assert collect_sorted_rows(index.search(texts(spark, "mug"), threshold=None)) == [
        (0, 1, 0, 0, "mug mug", 1)
    ]
