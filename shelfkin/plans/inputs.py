"""Readers for the input tables and the derived views shared across queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.features.products import TOKENS_COL, build_catalogue, with_tokens
from shelfkin.models.encoder import Encoder
from shelfkin.operators.pooling import WordVectors
from shelfkin.runtime import spread
from shelfkin.search.representations import Representation, representation
from shelfkin.sources.schemas import TABLE_SCHEMAS
from shelfkin.sources.stop_words import StopList, build_stop_list

# Default inference timestamp for predictions made by the built-in queries.
RUN_TIME = "2022-04-01 11:00:00"
# Environment the built-in queries deploy models to, within their scratch warehouses.
ENVIRONMENT = "prod"


class Inputs:
    """Reader for a data directory that stores each table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.load(self.path(name), "parquet", TABLE_SCHEMAS.get(name))

    @cached_property
    def stop_words(self) -> StopList:
        return build_stop_list(self.table("stop_words"))

    @cached_property
    def word_vectors(self) -> WordVectors:
        return WordVectors(self.table("word_vectors"))

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder.from_table(self.table("encoder_files"))

    def representation(self, name: str) -> Representation:
        vectors = self.word_vectors if name == "word_vectors" else None
        encoder = self.encoder if name == "encoder" else None
        return representation(
            name, stop_words=self.stop_words, word_vectors=vectors, encoder=encoder
        )

    def texts(
        self, table_name: str, key_col: str, text_col: str, *columns: str
    ) -> DataFrame:
        """Return the rows with non-null text as ``(id, text, *columns)``."""
        non_null_rows = self.table(table_name).where(F.isnotnull(text_col))
        return non_null_rows.select(
            F.col(key_col).alias("id"), F.col(text_col).alias("text"), *columns
        )

    def listings(self, *columns: str) -> DataFrame:
        return self.texts("listings", "listing_id", "body", *columns)

    def categories(self) -> DataFrame:
        return self.texts("category_texts", "category_id", "category_text")

    def searches(self) -> DataFrame:
        """Return the deduplicated search queries."""
        queries = self.texts("search_queries", "query_id", "query_text")
        return spread(queries.distinct(), scan=queries)

    def products(self) -> DataFrame:
        """Return the product catalogue with tokenized descriptions."""
        invoice_lines = self.table("invoice_lines")
        return with_tokens(
            spread(build_catalogue(invoice_lines), scan=invoice_lines), self.stop_words
        )

    def product_vectors(self, *columns: str) -> DataFrame:
        """Return ``(id, vector, *columns)`` per stock code, averaging in-vocabulary token vectors (zeros if none)."""
        embedded = self.word_vectors.embed(self.products(), TOKENS_COL)
        return embedded.select(F.col("stock_code").alias("id"), "vector", *columns)
