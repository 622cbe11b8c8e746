"""CSV parsing, with fields kept as strings or cast to inferred types."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfkin.functions.times import parse_iso_time
from shelfkin.sources.text_files import read_lines

# RFC 4180 quoting: a quote inside a quoted field is doubled, and a backslash is an ordinary character.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
MISSING_VALUE = "NA"
DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = (LongType(), DoubleType(), TimestampType())


def _parse_fields(num_fields: int) -> Column:
    return F.from_csv(
        "line_text",
        F.lit(", ".join(f"field{i} string" for i in range(num_fields))),
        CSV_OPTIONS,
    )


def parse_csv_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse numbered CSV lines into ``(file_name, line_no, *columns)``, keeping every field as a string.

    Line 1 of each file is always skipped as the header, and empty or space-only lines are dropped. Other lines are
    parsed independently: fields map by position, empty and missing fields are null, and extra fields are dropped.
    """
    data_lines = lines.where((F.col("line_no") > 1) & (F.trim("line_text") != ""))
    parsed = data_lines.select(
        "file_name", "line_no", F.inline(F.array(_parse_fields(len(columns))))
    )
    return parsed.toDF("file_name", "line_no", *columns)


def header_names(lines: DataFrame) -> list[str | None]:
    """Return the column names from the header line with the most fields, breaking ties by ascending file name."""
    header = (
        lines.where(F.col("line_no") == 1)
        .orderBy(F.size(F.split("line_text", ",")).desc(), "file_name")
        .first()
    )
    return (
        [name or None for name in next(csv.reader([header.line_text]))]
        if header
        else []
    )


def parse(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values."""
    if isinstance(data_type, TimestampType):
        return parse_iso_time(text)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(r"\A *[+-]?\d+ *\z"), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(
            text.rlike(rf"\A *{DECIMAL_NUMBER} *\z"), text.try_cast(data_type)
        )
    return text.try_cast(data_type)


def infer_types(df: DataFrame) -> list[DataType]:
    """Infer each string column's type as the one that parses the most values.

    Falls back to string if no type parses more than half of the non-null values. Unlike Spark's schema inference,
    this does not let a single malformed value turn a numeric column into a string column.
    """
    count_exprs = [
        F.array(
            F.count(text),
            *(F.count(parse(text, data_type)) for data_type in INFERRED_TYPES),
        )
        for text in (df[f"`{name}`"] for name in df.columns)
    ]
    return [
        (
            INFERRED_TYPES[parsed_counts.index(max(parsed_counts))]
            if 2 * max(parsed_counts) > non_null_count
            else StringType()
        )
        for non_null_count, *parsed_counts in df.agg(*count_exprs).first()
    ]


def read_dataset(
    spark: SparkSession,
    path: str | list[str],
    file_format: str = "csv",
    schema: StructType | None = None,
    index_column: str = "row_index",
) -> DataFrame:
    """Read a dataset's files into one typed DataFrame. ``NA`` and unparseable values become null.

    With a ``schema``, fields are matched by position and parsed directly from their raw text, so no value depends on
    any other row or file. Without one, CSV column names come from the header, types are inferred from the data, and
    an unnamed first column is named ``index_column``.
    """
    if file_format == "parquet":
        df = spark.read.load(path, format="parquet")
        return df if schema is None else _conform_to_schema(df, schema)
    if file_format != "csv":
        raise ValueError(
            f"Unsupported file format {file_format!r}; use 'csv' or 'parquet'"
        )
    lines = read_lines(spark, path)
    names = schema.names if schema else header_names(lines)
    positional_names = [f"field{i}" for i in range(len(names))]
    raw_df = parse_csv_lines(lines, positional_names).select(
        [
            F.nullif(column, F.lit(MISSING_VALUE)).alias(column)
            for column in positional_names
        ]
    )
    if schema is None:
        names = [
            name or (f"_c{i}" if i else index_column) for i, name in enumerate(names)
        ]
        schema = StructType(list(map(StructField, names, infer_types(raw_df))))
    return _conform_to_schema(raw_df, schema)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match ``schema``. Values that cannot be converted become null."""

    def cast_column(position: int, target_type: DataType) -> Column:
        if position >= len(df.columns):
            return F.lit(None).cast(target_type)
        value = df[f"`{df.columns[position]}`"]
        source_type = df.schema[position].dataType
        if source_type == target_type:
            return value
        if isinstance(source_type, FractionalType) and isinstance(
            target_type, IntegralType
        ):
            return F.when(value == F.rint(value), value.try_cast(target_type))
        return parse(value.cast("string"), target_type)

    return df.select(
        [
            cast_column(i, column.dataType).alias(column.name)
            for i, column in enumerate(schema)
        ]
    )
