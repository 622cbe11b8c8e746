"""Read and write word vector text files: one word and its values per line, separated by single spaces.

GloVe files have no header. word2vec and fastText files start with a ``COUNT DIMENSION`` header line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.functions.vectors import is_finite
from shelfkin.operators.joins import skew_aware_join
from shelfkin.runtime import materialize
from shelfkin.sources.text_files import read_lines, write_lines


@dataclass(frozen=True)
class VectorFiles:
    """Parsed vectors and rejected lines from a set of vector files."""

    vectors: DataFrame
    """``(file_name, word, vector)``, from the first valid line for each word in each file."""
    bad_lines: DataFrame
    """``(file_name, line_no, problem)`` for every line that failed validation."""


def _split_fields(line_col: str) -> Column:
    return F.split(F.rtrim(line_col), " ")


def _dimension(first_line_col: str, headed: bool) -> Column:
    if not headed:
        return F.size(_split_fields(first_line_col)) - 1
    is_header = F.rtrim(first_line_col).rlike(r"\A[+-]?\d+ [+-]?\d+\z")
    return F.when(is_header, F.get(_split_fields(first_line_col), 1).try_cast("int"))


def read_vector_files(
    spark: SparkSession, path: str | list[str], headed: bool
) -> VectorFiles:
    """Read one model per file and validate every line against its file's dimension."""
    lines_df = read_lines(spark, path)
    first_lines_df = lines_df.where(F.col("line_no") == 1)
    dimensions_df = first_lines_df.select(
        "file_name", _dimension("line_text", headed).alias("dimension")
    )

    word = F.substring_index("line_text", " ", 1)
    vector_text = F.rtrim(F.substr("line_text", F.length(word) + 2))
    parsed_df = skew_aware_join(
        lines_df.where(F.col("line_no") > int(headed)), dimensions_df, ["file_name"]
    ).select(
        "file_name",
        "line_no",
        "dimension",
        word.alias("word"),
        F.split(vector_text, " ").try_cast("array<float>").alias("vector"),
        # The cast alone would also accept hexadecimal numbers, type suffixes and padding.
        vector_text.rlike(r"[^0-9eE+. -]").alias("stray_character"),
    )
    error = (
        F.when(F.coalesce("dimension", F.lit(0)) <= 0, "no_dimension")
        .when(F.col("word") == "", "no_word")
        .when(F.size("vector") != F.col("dimension"), "wrong_dimension")
        .when(F.col("stray_character") | ~F.forall("vector", is_finite), "bad_number")
    )
    checked_df = materialize(
        parsed_df.select(
            "file_name", "line_no", "word", "vector", error.alias("problem")
        )
    ).frame
    valid_df = checked_df.where(F.col("problem").isNull())
    return VectorFiles(
        valid_df.groupBy("file_name", "word").agg(
            F.min_by("vector", "line_no").alias("vector")
        ),
        checked_df.where(F.col("problem").isNotNull()).select(
            "file_name", "line_no", "problem"
        ),
    )


def add_headers(lines_df: DataFrame) -> DataFrame:
    """Prepend a ``COUNT DIMENSION`` header to each file. Every input line is counted and copied unchanged."""
    field_count = F.when(
        F.col("line_no") == 1, F.size(F.array_remove(_split_fields("line_text"), ""))
    )
    header = F.concat_ws(" ", F.count("*"), F.max(field_count) - 1)
    headers_df = (
        lines_df.groupBy("file_name")
        .agg(header.alias("line_text"))
        .withColumn("line_no", F.lit(1))
    )
    return lines_df.withColumn("line_no", F.col("line_no") + 1).unionByName(headers_df)


def export_vectors(
    vectors_df: DataFrame,
    dimension: int,
    output_dir: str,
    file_name: str = "vectors.txt",
) -> str:
    """Write a header and ``(word, vector)`` rows to a file in a new directory and return the file's path.

    Values round-trip exactly as 32-bit floats. Words that are empty or contain a space or a line break are
    dropped, because the format cannot represent them.
    """
    valid_df = vectors_df.where(F.col("word").rlike(r"\A[^ \n\r]+\z"))
    values = F.col("vector").cast("array<float>").cast("array<string>")
    header_df = valid_df.agg(
        F.concat_ws(" ", F.count("*"), F.lit(dimension)).alias("line_text")
    )
    body_df = valid_df.select(
        F.concat_ws(" ", "word", values).alias("line_text"),
        F.col("word").alias("line_no"),
    )
    # The word is the sort key. The header uses the empty string so that it sorts first.
    lines_df = header_df.withColumn("line_no", F.lit("")).unionByName(body_df)
    write_lines(lines_df.withColumn("file_name", F.lit(file_name)), output_dir)
    return f"{output_dir}/{file_name}"
