"""Product job plans. Each runs end to end in an empty scratch warehouse and returns its output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.features.products import (
    PRODUCT_KEY,
    TOKENS_COL,
    get_product_codes,
    token_features,
    token_lookup,
)
from shelfkin.features.store import upsert, with_features, with_merge_outcome
from shelfkin.functions.times import TimestampLike
from shelfkin.jobs import experiments, products
from shelfkin.jobs.features import write_features
from shelfkin.models.packaging import PackagedModel
from shelfkin.models.registry import ModelVersions
from shelfkin.models.skip_gram import train_skip_gram
from shelfkin.models.word_vectors import WordVectorModel
from shelfkin.operators.joins import skew_aware_join
from shelfkin.operators.rows import add_model_metadata
from shelfkin.operators.terms import word_counts
from shelfkin.plans.inputs import ENVIRONMENT, RUN_TIME, Inputs
from shelfkin.runtime import materialize, measure
from shelfkin.search.neighbour_map import neighbour_map
from shelfkin.sources.tables import Table, Warehouse

FEATURE_TABLE = "product_features"
# Cutoff date that splits the invoices into an earlier and a later period.
PERIOD_BOUNDARY = "2022-01-01"


def _write_token_features(
    inputs: Inputs,
    warehouse: Warehouse,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> Table:
    definition = token_features(inputs.stop_words)
    return write_features(
        warehouse,
        inputs.path("invoice_lines"),
        FEATURE_TABLE,
        definition,
        start=start,
        end=end,
    )


def _deploy_pretrained_vectors(inputs: Inputs, warehouse: Warehouse) -> ModelVersions:
    """Write the token features and deploy a pre-trained word vector model that looks them up."""
    lookup = token_lookup(_write_token_features(inputs, warehouse).name)
    registry = ModelVersions(warehouse, products.MODEL_NAME)
    model = PackagedModel(
        WordVectorModel.of(inputs.word_vectors.table, TOKENS_COL), lookups=[lookup]
    )
    registry.deploy(registry.register(model), ENVIRONMENT)
    return registry


def product_token_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with each product's latest description and its tokens."""
    return _write_token_features(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    ).read()


def product_features_merge(
    spark: SparkSession, data_dir: str, boundary: TimestampLike = PERIOD_BOUNDARY
) -> DataFrame:
    """Upsert a later period's features into an earlier feature table and return each row with its merge outcome."""
    inputs = Inputs(spark, data_dir)
    table = _write_token_features(inputs, Warehouse.scratch(spark), end=boundary)
    previous_df = table.read()
    updates_df = materialize(
        token_features(inputs.stop_words).over(
            inputs.table("invoice_lines"), start=boundary
        )
    ).frame
    upsert(table, updates_df, PRODUCT_KEY)
    return with_merge_outcome(
        table.read(), previous_df, updates_df, PRODUCT_KEY.columns
    )


def description_training_set(
    spark: SparkSession, data_dir: str, features_until: TimestampLike = PERIOD_BOUNDARY
) -> DataFrame:
    """Look up tokens for the current products in a stale feature table, flagging which products have features."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    lookup = token_lookup(
        _write_token_features(inputs, warehouse, end=features_until).name,
        "has_features",
    )
    return with_features(
        warehouse, get_product_codes(inputs.table("invoice_lines")), [lookup]
    )


def description_vocabulary(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Return description tokens that occur at least ``min_count`` times, flagging those with a pre-trained vector."""
    inputs = Inputs(spark, data_dir)
    pretrained_vocab = measure(
        inputs.table("word_vectors").select("word", F.lit(True).alias("has_vector"))
    )
    vocab_df = skew_aware_join(
        word_counts(inputs.products(), TOKENS_COL, min_count),
        pretrained_vocab,
        ["word"],
        "left",
    )
    return vocab_df.fillna({"has_vector": False})


def train_description_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model version on the product descriptions and return its word vectors."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = _write_token_features(inputs, warehouse)
    version = products.train_description_model(
        warehouse, inputs.path("invoice_lines"), table.name
    )
    return ModelVersions(warehouse, products.MODEL_NAME).load(version).model.table.frame


def description_word_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on the descriptions and project them to 2D for visual inspection."""
    word_vectors = materialize(
        train_skip_gram(Inputs(spark, data_dir).products(), TOKENS_COL)
    )
    coords_df = neighbour_map(
        word_vectors.select(F.col("word").alias("id"), "vector")
    ).withColumnRenamed("id", "word")
    return word_vectors.frame.drop("vector").join(coords_df, "word")


def product_embeddings(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Embed product codes with a saved model that looks up their tokens and averages the in-vocabulary vectors."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    registry = _deploy_pretrained_vectors(inputs, warehouse)
    version = registry.deployed(ENVIRONMENT)
    scored_df = registry.load(version).score(
        warehouse, get_product_codes(inputs.table("invoice_lines"))
    )
    return add_model_metadata(scored_df.drop("known_tokens"), version, run_time)


def similar_products(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Find each product's top five matches using the pre-trained vectors. Products with no match get rank 0."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _deploy_pretrained_vectors(inputs, warehouse)
    lines = warehouse.link("invoice_lines", inputs.path("invoice_lines"))
    table = products.find_similar_products(
        warehouse, ENVIRONMENT, lines, "similar_products", run_time=run_time
    )
    return products.explode_matches(
        table.read(), "model_version", "inference_timestamp"
    )


def similar_products_refresh(
    spark: SparkSession, data_dir: str, boundary: TimestampLike = PERIOD_BOUNDARY
) -> DataFrame:
    """Incrementally refresh similar products for a later period and return each pair with its previous rank."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    model = WordVectorModel.of(inputs.word_vectors.table, TOKENS_COL)
    table = warehouse.table("similar_products")

    def refresh_matches(**period: TimestampLike) -> DataFrame:
        features_df = _write_token_features(inputs, warehouse, **period).read()
        products.store_similar_products(
            table, model.predict(features_df.drop("description")), incremental=True
        )
        return products.explode_matches(table.read()).where(F.col("match_rank") > 0)

    previous_df = (
        refresh_matches(end=boundary)
        .drop("score")
        .withColumnRenamed("match_rank", "previous_rank")
    )
    current_df = refresh_matches(start=boundary)
    return current_df.join(previous_df, ["stock_code", "similar_code"], "left").select(
        *current_df.columns, "previous_rank"
    )


def daily_recommendation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline (features, training, deployment and similarity search) and return its output."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = products.run_daily(
        warehouse,
        ENVIRONMENT,
        inputs.path("invoice_lines"),
        stop_words=inputs.stop_words,
    )
    return format_daily_results(table.read())


def format_daily_results(results_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select a daily run's output columns, splitting each product's matches into parallel code and score arrays."""
    return results_df.select(
        "stock_code",
        *extra_cols,
        TOKENS_COL,
        "known_tokens",
        "prediction",
        F.col("similar_products.similar_code").alias("similar_codes"),
        F.col("similar_products.score").alias("scores"),
        "model_version",
    )


def word_token_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed products using plain word tokens, MLlib's stop words and a single training epoch."""
    lines_df = Inputs(spark, data_dir).table("invoice_lines")
    return experiments.embed_plain_words(
        Warehouse.scratch(spark), lines_df, "plain_words"
    ).read()


def holdout_embedding_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed all products with a model trained on an 80% split."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    lines, stop_words = (
        warehouse.link(name, inputs.path(name))
        for name in ("invoice_lines", "stop_words")
    )
    return experiments.embed_with_holdout(
        warehouse, lines, stop_words, "holdout_vectors"
    )
