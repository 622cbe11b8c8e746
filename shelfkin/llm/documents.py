"""Shared helpers for corpus operators: document keys and pass-through of input columns.

A document is identified by its id and text. Rows that match on both are the same document and get the same result;
ids are compared with null-safe equality. Input columns are temporarily renamed, so they cannot collide with an
operator's working columns. A result column replaces any input column of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.operators.joins import skew_aware_join
from shelfkin.operators.rows import row_hash
from shelfkin.runtime import SizedFrame, materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for nulls."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )


def document_key(key: str, text: str) -> Column:
    """Build a non-null composite document key that sorts by id, with null ids last."""
    return F.struct(
        F.isnull(key).alias("unnamed"),
        F.col(key).alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )


def null_safe_key(column: str) -> Column:
    """Wrap a column in a struct to make it a null-safe join key."""
    return F.struct(F.col(column).alias("value"))


def materialize_shared(rows: DataFrame) -> SizedFrame:
    """Materialize an intermediate result to shared storage so it can be reused without recomputation."""
    return materialize(rows).packed()


def with_working_columns(rows: DataFrame, **working_cols: Column | str) -> DataFrame:
    """Add working columns, giving the input columns temporary names to avoid collisions."""
    temp_names = (f"_own{i}" for i in range(len(rows.columns)))
    return rows.select("*", *working_cols.values()).toDF(*temp_names, *working_cols)


def restore_columns(
    working_df: DataFrame, rows: DataFrame, /, **results: Column
) -> DataFrame:
    """Undo :func:`with_working_columns`, selecting the original columns of ``rows`` followed by ``results``.

    A result column replaces any input column of the same name.
    """
    result_cols = {name.lower(): value.alias(name) for name, value in results.items()}
    input_cols = [
        result_cols.pop(name.lower(), F.col(f"_own{i}").alias(name))
        for i, name in enumerate(rows.columns)
    ]
    return working_df.select(*input_cols, *result_cols.values())


def deduplicate_rows(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate rows by id and text. Only rows with duplicate ids are compared."""
    duplicate_ids = materialize_shared(
        docs.groupBy(null_safe_key(key).alias("id"))
        .count()
        .where("count > 1")
        .select("id")
    )
    if not duplicate_ids.rows:
        return docs
    keyed_df = with_working_columns(
        docs, id=null_safe_key(key), document=document_key(key, text)
    )
    candidates = skew_aware_join(keyed_df, duplicate_ids, ["id"], "left_semi")
    deduped_df = candidates.groupBy("document").agg(
        F.min_by(F.struct(*keyed_df.columns), row_hash(keyed_df)).alias("row")
    )
    return restore_columns(
        skew_aware_join(keyed_df, duplicate_ids, ["id"], "left_anti").unionByName(
            deduped_df.select("row.*")
        ),
        docs,
    )
