"""Queries for text similarity and search."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.features.products import token_features
from shelfkin.jobs.features import write_features
from shelfkin.jobs.matching import TextTable, match_tables
from shelfkin.plans.inputs import Inputs
from shelfkin.runtime import measure, spread
from shelfkin.search.index import SearchIndex
from shelfkin.search.representations import representation
from shelfkin.search.rules import MatchRule
from shelfkin.search.texts import (
    pair_scores,
    text_score_matrix,
    top_matches,
    with_matched_text,
)
from shelfkin.sources.stop_words import build_stop_list
from shelfkin.sources.tables import Warehouse

PAIR_METHODS = ("bow", "tfidf", "word_vectors")
INGESTION_ORDER = ("batch_no", "id")


def similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF cosine similarity of every listing-category pair."""
    inputs = Inputs(spark, data_dir)
    matrix = text_score_matrix(
        spread(inputs.listings()), inputs.categories(), inputs.representation("tfidf")
    )
    return matrix.toDF("listing_id", "category_id", "score")


def distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean distance between the mean word vectors of every listing-category pair."""
    inputs = Inputs(spark, data_dir)
    method = inputs.representation("word_vectors")
    matrix = text_score_matrix(
        spread(inputs.listings()), inputs.categories(), method, "euclidean", decimals=6
    )
    return matrix.toDF("listing_id", "category_id", "distance")


def _score_pairs(inputs: Inputs, methods: Sequence[str], metric: str) -> DataFrame:
    pairs = spread(inputs.table("text_pairs")).withColumnRenamed("pair_id", "id")

    def score_with_method(method_name: str) -> DataFrame:
        scores = pair_scores(pairs, inputs.representation(method_name), metric)
        return scores.select(
            F.col("id").alias("pair_id"), F.lit(method_name).alias("method"), "score"
        )

    return reduce(DataFrame.union, map(score_with_method, methods))


def pair_similarity(
    spark: SparkSession, data_dir: str, methods: Sequence[str] = PAIR_METHODS
) -> DataFrame:
    """Compute the cosine similarity of each text pair for each representation."""
    return _score_pairs(Inputs(spark, data_dir), methods, "cosine")


def pair_distance(
    spark: SparkSession, data_dir: str, methods: Sequence[str] = PAIR_METHODS
) -> DataFrame:
    """Compute the Euclidean distance of each text pair for each representation."""
    scores = _score_pairs(Inputs(spark, data_dir), methods, "euclidean")
    return scores.select("pair_id", "method", F.round("score", 6).alias("distance"))


def encoder_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each text pair using a pre-trained transformer's first-token vectors."""
    return _score_pairs(Inputs(spark, data_dir), ["encoder"], "cosine").drop("method")


def match_text_tables(
    spark: SparkSession,
    data_dir: str,
    filter_words: Sequence[str] = ("small", "large", "mini"),
) -> DataFrame:
    """Match each listing to its top three products by mean word vectors.

    Results are written to an ORC table and read back. Unmatched listings get rank 0.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    features = write_features(
        warehouse,
        inputs.path("invoice_lines"),
        "products",
        token_features(inputs.stop_words),
    )
    listings = TextTable(
        warehouse.link("listings", inputs.path("listings")), "listing_id", "body"
    )
    products = TextTable(features.name, "stock_code", "description")
    stop_words = build_stop_list(inputs.table("stop_words"), filter_words)
    method = representation(
        "word_vectors", stop_words=stop_words, word_vectors=inputs.word_vectors
    )
    table = match_tables(
        warehouse, listings, products, "matches", method, output_format="orc"
    )
    return table.read().toDF(
        "listing_id", "match_rank", "stock_code", "description", "score"
    )


def query_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search query's top three listings by TF-IDF cosine similarity, with the listing text."""
    inputs = Inputs(spark, data_dir)
    matches = top_matches(
        inputs.searches(), spread(inputs.listings()), inputs.representation("tfidf")
    )
    matches_with_text = with_matched_text(matches, measure(inputs.listings()))
    return matches_with_text.toDF(
        "query_id", "match_rank", "listing_id", "body", "score"
    )


def listing_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's three most similar listings by mean word vectors, excluding self-matches."""
    inputs = Inputs(spark, data_dir)
    matches = top_matches(
        spread(inputs.listings()), None, inputs.representation("word_vectors")
    )
    return matches.withColumnRenamed("query_id", "listing_id")


def listing_nearest_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's three nearest neighbours by Euclidean distance between mean word vectors."""
    inputs = Inputs(spark, data_dir)
    rule = MatchRule("euclidean", threshold=None)
    matches = top_matches(
        spread(inputs.listings()), None, inputs.representation("word_vectors"), rule
    )
    return matches.toDF("listing_id", "match_rank", "match_id", "distance")


def listing_matches_over_threshold(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return all ordered pairs of listings with a TF-IDF cosine similarity of at least ``threshold``."""
    inputs = Inputs(spark, data_dir)
    rule = MatchRule(limit=None, threshold=threshold)
    matches = top_matches(
        spread(inputs.listings()), None, inputs.representation("tfidf"), rule
    )
    return matches.select(F.col("query_id").alias("listing_id"), "match_id", "score")


def best_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's top three categories by bag-of-words similarity, with no score threshold."""
    inputs = Inputs(spark, data_dir)
    categories = measure(inputs.categories())
    matches = top_matches(
        spread(inputs.listings()),
        categories.frame,
        inputs.representation("bow"),
        MatchRule(threshold=None),
    )
    matches_with_text = with_matched_text(matches, categories)
    return matches_with_text.toDF(
        "listing_id", "match_rank", "category_id", "category_text", "score"
    )


def build_listing_index(inputs: Inputs, metric: str = "cosine") -> SearchIndex:
    """Build a word-vector index of all listings in ingestion order."""
    index = SearchIndex(Warehouse.scratch(inputs.spark).table("listing_index"))
    index.append(
        inputs.listings("batch_no"),
        inputs.representation("word_vectors"),
        metric,
        INGESTION_ORDER,
    )
    return index


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cosine index incrementally, one batch of listings at a time, and return its entries."""
    inputs = Inputs(spark, data_dir)
    listings = inputs.listings("batch_no")
    method = inputs.representation("word_vectors")
    index = SearchIndex(Warehouse.scratch(spark).table("listing_index"))
    batch_numbers = sorted(
        row.batch_no for row in listings.select("batch_no").distinct().collect()
    )
    for batch_no in batch_numbers or [None]:
        index.append(listings.where(F.col("batch_no") == batch_no), method)
    return index.entries().select(
        F.col("id").alias("listing_id"), "text_index", "batch_no", "vector"
    )


def index_search_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search query's top three matches from a stored cosine index."""
    inputs = Inputs(spark, data_dir)
    return (
        build_listing_index(inputs)
        .search(inputs.searches())
        .withColumnsRenamed({"id": "listing_id", "text": "body"})
    )


def index_search_approx(
    spark: SparkSession, data_dir: str, recall: float = 0.97
) -> DataFrame:
    """Approximate ``index_search_cosine`` by probing only a few index cells, which may miss some matches."""
    inputs = Inputs(spark, data_dir)
    return _select_listing_matches(
        build_listing_index(inputs).search(
            inputs.searches(), columns=["id"], recall=recall
        )
    )


def index_search_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search query's three nearest neighbours in a stored Euclidean index, by squared distance."""
    inputs = Inputs(spark, data_dir)
    index = SearchIndex(Warehouse.scratch(spark).table("listing_index"))
    index.append(inputs.listings(), inputs.representation("word_vectors"), "euclidean")
    matches = index.search(inputs.searches(), columns=["id"], ties="id")
    return _select_listing_matches(matches).withColumnRenamed(
        "score", "squared_distance"
    )


def tfidf_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search query's top three matches from a TF-IDF index with IDF fitted on the first batch only."""
    inputs = Inputs(spark, data_dir)
    listings = inputs.listings("batch_no")
    is_first_batch = F.col("batch_no") == listings.agg(F.min("batch_no")).first()[0]
    index = SearchIndex(Warehouse.scratch(spark).table("listing_index"))
    index.append(listings.where(is_first_batch), inputs.representation("tfidf"))
    index.append(listings.where(~is_first_batch), order=INGESTION_ORDER)
    return _select_listing_matches(
        index.search(inputs.searches(), columns=["id"], ties="id")
    )


def _select_listing_matches(matches: DataFrame) -> DataFrame:
    return matches.select(
        "query_id", "match_rank", F.col("id").alias("listing_id"), "score"
    )
