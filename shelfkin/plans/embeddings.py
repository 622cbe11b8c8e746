"""Queries for text and word embeddings, and nearest-neighbour search over precomputed vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.features.products import TOKENS_COL, token_lookup
from shelfkin.functions import text, vectors
from shelfkin.models.packaging import PackagedModel, load_model
from shelfkin.models.word_vectors import WordVectorModel
from shelfkin.operators.joins import skew_aware_join
from shelfkin.operators.pooling import UNKNOWN_WORD, get_first_token_states, pool_states
from shelfkin.plans.inputs import Inputs
from shelfkin.runtime import materialize, new_scratch_path, spread
from shelfkin.search.neighbours import (
    nearest_neighbours,
    nearest_neighbours_by_dimension,
)
from shelfkin.search.recommend import SIMILAR_ITEMS
from shelfkin.search.rules import MatchRule
from shelfkin.sources.stop_words import spark_stop_words, tokenized
from shelfkin.sources.tables import Warehouse
from shelfkin.sources.vector_files import export_vectors, read_vector_files


def text_mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each listing's in-vocabulary word vectors, falling back to the unknown-word vector if there are none."""
    inputs = Inputs(spark, data_dir)
    listings = tokenized(spread(inputs.listings()), "tokens", "text", inputs.stop_words)
    listings = listings.select(F.col("id").alias("listing_id"), "tokens")
    return inputs.word_vectors.embed(
        listings, "tokens", fallback_word=UNKNOWN_WORD
    ).drop("tokens")


def text_vectors_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each listing's word vectors, counting out-of-vocabulary tokens in the denominator as MLlib does."""
    inputs = Inputs(spark, data_dir)
    words = text.remove_stop_words(text.extract_ascii_words("text"), spark_stop_words())
    listings = spread(inputs.listings()).select(
        F.col("id").alias("listing_id"), words.alias("words")
    )
    embedded = inputs.word_vectors.embed(listings, "words", count_unknown=True)
    return embedded.select("listing_id", F.size("words").alias("token_count"), "vector")


def pool_token_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool an encoder's hidden states into a first-token vector and a mean vector per text."""
    return pool_states(
        Inputs(spark, data_dir).table("token_states"),
        "text_id",
        "token_pos",
        "hidden_state",
    )


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode cleaned listings with a pre-trained transformer, store the token states, and pool them per listing."""
    inputs = Inputs(spark, data_dir)
    states_table = Warehouse.scratch(spark).table("token_states")
    states_table.replace(
        inputs.encoder.token_states(
            spread(inputs.listings()), "id", text.clean_text("text")
        )
    )
    return pool_states(
        states_table.read(), "id", "token_pos", "hidden_state"
    ).withColumnRenamed("id", "listing_id")


def unit_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2 norm and unit vector of each word in the vocabulary."""
    word_vectors = Inputs(spark, data_dir).table("word_vectors")
    return word_vectors.select(
        "word",
        vectors.norm("vector").alias("norm"),
        vectors.l2_normalize("vector").alias("unit_vector"),
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a word vector model, then join its vectors to those read back from its text export."""
    word_vectors = Inputs(spark, data_dir).word_vectors
    model_path = new_scratch_path(spark, "model")
    lookups = [token_lookup("product_features")]
    PackagedModel(
        WordVectorModel.of(word_vectors.table, TOKENS_COL),
        {"source": "word_vectors"},
        lookups,
    ).save(spark, model_path)

    loaded = load_model(spark, model_path)
    model, (lookup,) = loaded.model, loaded.lookups
    exported = read_vector_files(
        spark,
        export_vectors(model.table.frame, model.dimension, f"{model_path}/text"),
        headed=True,
    )
    exported_vectors = exported.vectors.select(
        "word", F.col("vector").alias("text_vector")
    )
    metadata = {
        "dimension": model.dimension,
        "lookup_key": lookup.keys[0],
        "lookup_feature": lookup.features[0],
    }
    joined = model.table.frame.join(exported_vectors, "word", "left")
    return joined.withColumns({name: F.lit(value) for name, value in metadata.items()})


def word_synonyms(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the nearest neighbours of each word in the vocabulary, excluding the word itself."""
    words = Inputs(spark, data_dir).word_vectors.table.select(
        F.col("word").alias("id"), "vector"
    )
    return nearest_neighbours(words, MatchRule(limit=limit, threshold=None)).toDF(
        "word", "match_rank", "synonym", "score"
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite, non-zero vector's top five neighbours by cosine similarity, with their distances."""
    embeddings = (
        Inputs(spark, data_dir)
        .table("embeddings")
        .select("vec_id", "embedding")
        .toDF("id", "vector")
    )
    valid_vectors = materialize(
        embeddings.where(
            F.forall("vector", vectors.is_finite) & vectors.is_nonzero("vector")
        )
    )
    matches = nearest_neighbours_by_dimension(valid_vectors, SIMILAR_ITEMS)
    for side in ("query", "match"):
        side_vectors = valid_vectors.select(
            F.col("id").alias(f"{side}_id"), F.col("vector").alias(f"{side}_vector")
        )
        matches = skew_aware_join(matches, side_vectors, [f"{side}_id"], costly=True)
    return matches.select(
        F.col("query_id").alias("vec_id"),
        "match_rank",
        F.col("match_id").alias("neighbour_id"),
        "score",
        F.round(vectors.distance("query_vector", "match_vector"), 6).alias("distance"),
    )


def encoder_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three matches for each text, using an encoder's first-token vectors."""
    first_states = get_first_token_states(
        Inputs(spark, data_dir).table("token_states"),
        "text_id",
        "token_pos",
        "hidden_state",
    )
    return nearest_neighbours(
        first_states.toDF("id", "vector"), MatchRule()
    ).withColumnRenamed("query_id", "text_id")
