"""Product features derived from invoice lines. Lines with any missing field are excluded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfkin.features.definition import FeatureDefinition
from shelfkin.features.store import FeatureLookup, TableKey
from shelfkin.functions.times import parse_invoice_time
from shelfkin.operators.rows import is_complete
from shelfkin.sources.stop_words import DEFAULT_STOP_WORDS, StopList, tokenized

TOKENS_COL = "description_preprocessed"
PRODUCT_KEY = TableKey(("stock_code",))


@dataclass(frozen=True)
class InvoiceColumns:
    """Column name mapping for the invoice table that the product jobs read. Outputs use the default names."""

    code: str = "stock_code"
    description: str = "description"
    order: Sequence[str] = ("line_id",)
    """The columns that define entry order. If empty, descriptions are ordered by code point instead."""
    customer: str = "customer_id"
    time: str = "invoice_date"

    @property
    def stock_code(self) -> Column:
        return F.col(self.code).cast("string").alias("stock_code")

    @property
    def line_id(self) -> Column:
        order_cols = self.order or [self.description]
        return F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])


def drop_incomplete_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_complete(lines))


def get_product_codes(
    lines: DataFrame, columns: InvoiceColumns = InvoiceColumns()
) -> DataFrame:
    return drop_incomplete_lines(lines).select(columns.stock_code).distinct()


def _group_descriptions(lines: DataFrame, columns: InvoiceColumns) -> GroupedData:
    """Group distinct descriptions by product. Map-side aggregation reduces the data before the shuffle."""
    grouped = drop_incomplete_lines(lines).groupBy(
        columns.stock_code, F.col(columns.description).alias("description")
    )
    return grouped.agg(
        F.max(columns.line_id).alias("line_id"), F.count("*").alias("line_count")
    ).groupBy("stock_code")


def build_catalogue(
    lines: DataFrame, columns: InvoiceColumns = InvoiceColumns()
) -> DataFrame:
    """Return each product's most recently entered ``(stock_code, line_id, description)`` and its ``line_count``."""
    return _group_descriptions(lines, columns).agg(
        F.max("line_id").alias("line_id"),
        F.max_by("description", "line_id").alias("description"),
        F.sum("line_count").alias("line_count"),
    )


def get_description_history(
    lines: DataFrame, columns: InvoiceColumns = InvoiceColumns()
) -> DataFrame:
    """Return each product's distinct ``descriptions``, ordered by last use, and its ``line_count``."""
    history = F.sort_array(F.collect_list(F.struct("line_id", "description")))[
        "description"
    ]
    return _group_descriptions(lines, columns).agg(
        history.alias("descriptions"), F.sum("line_count").alias("line_count")
    )


def with_tokens(products: DataFrame, stop_words: StopList) -> DataFrame:
    return tokenized(products, TOKENS_COL, "description", stop_words)


def token_features(
    stop_words: StopList = DEFAULT_STOP_WORDS,
    columns: InvoiceColumns = InvoiceColumns(),
    with_line_id: bool = False,
) -> FeatureDefinition:
    """Define features for each product's latest description and tokens. Text is cleaned per product, not per line.

    ``with_line_id`` adds ``line_id``, the entry order of the description's source line.
    """
    output_cols = (
        ["stock_code", "line_id", "description"]
        if with_line_id
        else ["stock_code", "description"]
    )
    return FeatureDefinition(
        lambda lines: with_tokens(
            build_catalogue(lines, columns).select(output_cols), stop_words
        ),
        PRODUCT_KEY,
        parse_invoice_time(columns.time),
    )


def token_lookup(table_name: str, found_flag: str | None = None) -> FeatureLookup:
    return FeatureLookup(
        table_name, [TOKENS_COL], ["stock_code"], found_flag=found_flag
    )


def summarize_invoice_lines(
    lines: DataFrame, columns: InvoiceColumns = InvoiceColumns()
) -> DataFrame:
    """Return one row with the table's shape and counts of complete lines and their distinct products and customers."""
    flagged = lines.select(columns.code, columns.customer, is_complete(lines)).toDF(
        "code", "customer", "complete"
    )
    return flagged.agg(
        F.count("*").alias("line_count"),
        F.lit(len(lines.columns)).alias("column_count"),
        F.count_if("complete").alias("complete_lines"),
        F.count_distinct(F.when(F.col("complete"), F.col("code"))).alias("products"),
        F.count_distinct(F.when(F.col("complete"), F.col("customer"))).alias(
            "customers"
        ),
    )
