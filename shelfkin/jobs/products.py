"""Daily jobs that compute each product's most similar products from invoice lines."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.features.products import (
    TOKENS_COL,
    InvoiceColumns,
    get_product_codes,
    token_features,
    token_lookup,
)
from shelfkin.features.store import with_features
from shelfkin.functions.times import TimestampLike
from shelfkin.jobs.features import write_features
from shelfkin.jobs.validation import validate_model
from shelfkin.models.packaging import PackagedModel
from shelfkin.models.registry import ModelVersions, get_stage
from shelfkin.models.skip_gram import SkipGram, train_skip_gram
from shelfkin.models.word_vectors import WordVectorModel
from shelfkin.operators.rows import hash128, add_model_metadata
from shelfkin.runtime import materialize
from shelfkin.search.neighbours import group_matches_by_query
from shelfkin.search.recommend import (
    SIMILAR_ITEMS,
    refresh_similar_items,
    similar_items,
)
from shelfkin.search.rules import MatchRule
from shelfkin.sources.stop_words import DEFAULT_STOP_WORDS, StopList
from shelfkin.sources.tables import Table, Warehouse
from shelfkin.streaming.invoices import ARRIVAL_ORDER, import_arriving_invoices
from shelfkin.streaming.runner import StreamRun

log = logging.getLogger(__name__)

MODEL_NAME = "description_vectors"


def train_description_model(
    warehouse: Warehouse,
    training_data_path: str,
    feature_table: str,
    model_name: str = MODEL_NAME,
    settings: SkipGram = SkipGram(),
    columns: InvoiceColumns = InvoiceColumns(),
) -> int:
    """Train word vectors on the stored tokens of all sold products and return the registered model version."""
    versions = ModelVersions(warehouse, model_name)
    lookups = [token_lookup(warehouse.table(feature_table).name)]
    products = with_features(
        warehouse,
        get_product_codes(warehouse.read(training_data_path), columns),
        lookups,
    )
    model = WordVectorModel.of(
        train_skip_gram(products, TOKENS_COL, settings), TOKENS_COL, settings.dimension
    )
    version = versions.register(PackagedModel(model, asdict(settings), lookups))
    log.info(
        "Registered version %d of model %s with %d words",
        version,
        model_name,
        model.table.rows,
    )
    return version


def find_similar_products(
    warehouse: Warehouse,
    environment: str,
    input_table: str,
    output_table: str,
    model_name: str = MODEL_NAME,
    run_time: TimestampLike | None = None,
    rule: MatchRule = SIMILAR_ITEMS,
    columns: InvoiceColumns = InvoiceColumns(),
    output_format: str = "parquet",
) -> Table:
    """Embed each product in a table of invoice lines with the deployed model and write its top matches."""
    if not input_table or not output_table:
        raise ValueError("The input and output table names must not be empty")
    table = warehouse.table(output_table)
    versions = ModelVersions(warehouse, model_name)
    version = versions.deployed(environment)
    scored_df = versions.load(version).score(
        warehouse, get_product_codes(warehouse.read(input_table), columns)
    )
    with_metadata_df = add_model_metadata(
        scored_df, version, run_time or datetime.now(UTC)
    )
    store_similar_products(table, with_metadata_df, rule, output_format=output_format)
    log.info(
        "Replaced table %s using version %d of model %s",
        table.name,
        version,
        model_name,
    )
    return table


def store_similar_products(
    table: Table,
    products: DataFrame,
    rule: MatchRule = SIMILAR_ITEMS,
    incremental: bool = False,
    output_format: str = "parquet",
) -> None:
    """Overwrite a table with ``products`` plus ``similar_products``, a ranked array of ``(similar_code, score)``.

    ``products`` must have ``stock_code`` and a ``prediction`` vector. With ``incremental``, existing matches computed
    under the same rule are reused unless vector changes invalidate them; the result equals a full refresh.
    """
    materialized = materialize(products)
    snapshot = table.snapshot()
    items = materialized.select(
        F.col("stock_code").alias("id"), F.col("prediction").alias("vector")
    )
    if incremental and snapshot and snapshot.properties.get("rule") == asdict(rule):
        old_df = table.read(snapshot)
        old_hashes = old_df.select(
            F.col("stock_code").alias("id"), hash128("prediction").alias("before")
        )
        joined_df = old_hashes.join(
            items.frame.select("id", hash128("vector").alias("after")), "id", "full"
        )
        changed_df = joined_df.where(~F.col("before").eqNullSafe(F.col("after")))
        old_matches = explode_matches(old_df).toDF(
            "query_id", "match_rank", "match_id", "score"
        )
        matches = refresh_similar_items(
            old_matches.where(F.col("match_rank") > 0), items, changed_df, rule
        )
    else:
        matches = similar_items(items, rule)

    grouped_matches = group_matches_by_query(
        matches, "stock_code", "similar_code", "similar_products"
    )
    result_df = materialized.frame.join(grouped_matches, "stock_code", "left")
    table.replace(
        result_df.withColumn(
            "similar_products", F.coalesce("similar_products", F.array())
        ),
        properties={"rule": asdict(rule)},
        file_format=output_format,
    )


def explode_matches(df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``similar_products`` into ``(stock_code, match_rank, similar_code, score)`` rows.

    An empty array produces one row with rank 0.
    """
    exploded_df = df.select(
        "stock_code",
        F.posexplode_outer("similar_products").alias("place", "entry"),
        *columns,
    )
    return exploded_df.select(
        "stock_code",
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("match_rank"),
        "entry.*",
        *columns,
    )


def run_daily(
    warehouse: Warehouse,
    environment: str,
    invoice_lines: str,
    feature_table: str = "product_features",
    output_table: str = "similar_products",
    model_name: str = MODEL_NAME,
    stop_words: StopList = DEFAULT_STOP_WORDS,
    run_time: TimestampLike | None = None,
    columns: InvoiceColumns = InvoiceColumns(),
    output_format: str = "parquet",
    with_line: bool = False,
) -> Table:
    """Update the features, train and deploy a model, and overwrite the similar products table.

    ``invoice_lines`` is a path or table name. Each step commits atomically, so an interrupted run is safe to retry.
    With ``with_line``, the feature table also records the source invoice line of each description.
    """
    get_stage(environment)
    versions = ModelVersions(warehouse, model_name)
    write_features(
        warehouse,
        invoice_lines,
        feature_table,
        token_features(stop_words, columns, with_line),
    )
    version = train_description_model(
        warehouse, invoice_lines, feature_table, model_name, columns=columns
    )
    # Word vectors are unsupervised, so there is no target to validate against.
    validate_model(versions, version, None, rules=(), mode="disabled")
    versions.deploy(version, environment)
    return find_similar_products(
        warehouse,
        environment,
        invoice_lines,
        output_table,
        model_name,
        run_time,
        SIMILAR_ITEMS,
        columns,
        output_format,
    )


def run_daily_from_uploads(
    warehouse: Warehouse,
    environment: str,
    upload_folder: str,
    invoice_table: str = "invoices",
    feature_table: str = "product_features",
    output_table: str = "similar_products",
    code_column: str | None = None,
    description_column: str | None = None,
    order_columns: Sequence[str] = ARRIVAL_ORDER,
    output_format: str = "parquet",
    stop_words: StopList = DEFAULT_STOP_WORDS,
) -> Table:
    """Ingest invoice files uploaded since the last run, keeping their column names, then run the daily pipeline.

    The code and description columns default to a file's second and third columns.
    """
    invoices = import_uploads(warehouse, upload_folder, invoice_table)
    _, code, description, *_ = invoices.read().drop(*ARRIVAL_ORDER).columns
    columns = InvoiceColumns(
        code_column or code, description_column or description, order_columns
    )
    options = {
        "stop_words": stop_words,
        "columns": columns,
        "output_format": output_format,
        "with_line": True,
    }
    return run_daily(
        warehouse, environment, invoices.name, feature_table, output_table, **options
    )


def import_uploads(
    warehouse: Warehouse, upload_folder: str, invoice_table: str
) -> Table:
    """Append each new file in a folder exactly once, taking column names from its header.

    The streaming checkpoint is stored under the table's location.
    """
    table = warehouse.table(invoice_table)
    run = StreamRun(
        f"{table.location}/progress/{uuid.uuid5(uuid.NAMESPACE_URL, upload_folder.rstrip('/')).hex}"
    )
    import_arriving_invoices(
        upload_folder, table, run, own_names=True
    ).awaitTermination()
    return table
