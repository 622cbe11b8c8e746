"""Read and write text files as ``(file_name, line_no, line_text)`` DataFrames."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfkin.operators.joins import skew_aware_join
from shelfkin.runtime import materialize
from shelfkin.sources.storage import Folder


def source_file_name() -> Column:
    """Return the base name of each row's source file."""
    # Spark percent-encodes the name. Escape plus signs first, or url_decode would turn them into spaces.
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def with_file_metadata(scan: DataFrame) -> DataFrame:
    """Add the source file name and input split to each line of a batch or streaming text scan."""
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    return scan.select(
        source_file_name().alias("file_name"), split, F.col("value").alias("line_text")
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, line_no, line_text)`` for :func:`with_file_metadata` output, numbered from 1 per file.

    Large files are read in parallel splits, each offset by the line counts of the preceding splits, which avoids
    sorting the lines. The scan is materialized first because a second scan might produce different splits.
    """
    materialized = materialize(
        lines.withColumn("serial", F.monotonically_increasing_id())
    )
    split_stats = materialized.frame.groupBy("split").agg(
        F.min("serial").alias("first"), F.count("*").alias("rows")
    )
    file_window = Window.partitionBy("split.file_path").orderBy(
        "split.file_block_start"
    )
    offset = F.sum("rows").over(file_window) - F.col("rows") + 1 - F.col("first")
    with_offset = skew_aware_join(
        materialized, split_stats.select("split", offset.alias("shift")), ["split"]
    )
    return with_offset.select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return add_line_numbers(with_file_metadata(spark.read.text(path)))


def write_lines(lines: DataFrame, location: str) -> None:
    """Write one UTF-8 file per ``file_name`` into a new folder, in ``line_no`` order.

    Lines are range-partitioned, sorted and written in parallel. The part files for each file are then concatenated.
    """
    folder = Folder(lines.sparkSession, location)
    sorted_lines = lines.repartitionByRange(
        "file_name", "line_no"
    ).sortWithinPartitions("file_name", "line_no")
    writer = sorted_lines.select("file_name", "line_text").write.options(
        maxRecordsPerFile=0, compression="none"
    )
    writer.partitionBy("file_name").text(folder / "_parts")
    for partition in folder.names("_parts"):
        parts = sorted(
            folder.names(f"_parts/{partition}"),
            key=lambda name: int(name.split("-")[1]),
        )
        folder.join(
            [f"_parts/{partition}/{part}" for part in parts],
            unquote(partition.removeprefix("file_name=")),
        )
