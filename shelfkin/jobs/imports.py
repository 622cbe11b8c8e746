"""Jobs for ingesting source files into tables. Rerunning a job overwrites its previous output."""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfkin.operators.ordering import with_row_number
from shelfkin.sources.csv_files import parse_csv_lines, read_dataset
from shelfkin.sources.schemas import INVOICE_FIELDS, TRIP_FILE_SCHEMA
from shelfkin.sources.stop_words import read_word_list
from shelfkin.sources.storage import CommitLog
from shelfkin.sources.tables import Table, Warehouse
from shelfkin.sources.text_files import read_lines, write_lines
from shelfkin.sources.vector_files import add_headers, read_vector_files

log = logging.getLogger(__name__)


def _write_table(table: Table, df: DataFrame, output_format: str = "parquet") -> Table:
    table.replace(df, file_format=output_format)
    log.info("Replaced table %s", table.name)
    return table


def import_invoices(
    warehouse: Warehouse,
    input_path: str,
    output_table: str,
    numbered: bool = False,
    output_format: str = "parquet",
) -> Table:
    """Load invoice CSV files, keeping all eight fields as strings.

    If ``numbered`` is set, add a ``line_id`` that records entry order: by file name, then by line number.
    """
    table = warehouse.table(output_table)
    lines = parse_csv_lines(read_lines(warehouse.spark, input_path), INVOICE_FIELDS)
    if numbered:
        lines = with_row_number(
            lines, ["file_name", "line_no"], "line_id"
        ).frame.select("line_id", *INVOICE_FIELDS)
    return _write_table(table, lines.drop("file_name", "line_no"), output_format)


def import_stop_words(
    warehouse: Warehouse, input_path: str, output_table: str
) -> Table:
    """Load a headerless word list."""
    return _write_table(
        warehouse.table(output_table), read_word_list(warehouse.spark, input_path)
    )


def import_trips(
    warehouse: Warehouse, input_path: str, output_table: str, file_format: str = "csv"
) -> Table:
    """Load trip files into one table using the trip schema."""
    table = warehouse.table(output_table)
    return _write_table(
        table, read_dataset(warehouse.spark, input_path, file_format, TRIP_FILE_SCHEMA)
    )


def import_dataset(
    warehouse: Warehouse,
    input_path: str,
    output_table: str,
    output_format: str = "parquet",
) -> Table:
    """Load arbitrary CSV files into one table, taking column names from the header and inferring their types."""
    return _write_table(
        warehouse.table(output_table),
        read_dataset(warehouse.spark, input_path),
        output_format,
    )


def import_vectors(
    warehouse: Warehouse,
    output_table: str,
    headed_path: str | None = None,
    plain_path: str | None = None,
) -> Table:
    """Load word-vector text files. Malformed lines are reported by file in the table ``<output_table>_bad_lines``."""
    table = warehouse.table(output_table)
    paths = {True: headed_path, False: plain_path}
    results = [
        read_vector_files(warehouse.spark, path, has_header)
        for has_header, path in paths.items()
        if path
    ]
    if not results:
        raise ValueError("Name a path with headed files, one with plain files, or both")
    _write_table(
        warehouse.table(f"{output_table}_bad_lines"),
        reduce(DataFrame.union, (result.bad_lines for result in results)),
    )
    return _write_table(
        table, reduce(DataFrame.union, (result.vectors for result in results))
    )


def convert_vectors(spark: SparkSession, input_path: str, output_location: str) -> str:
    """Rewrite headerless word-vector files with headers, and return the output folder.

    :func:`get_converted_folder` switches from the previous run's output only after all new files are written.
    """
    folder = f"files-{uuid.uuid4().hex}"
    write_lines(
        add_headers(read_lines(spark, input_path)), f"{output_location}/{folder}"
    )
    CommitLog(spark, f"{output_location}/versions").add({"folder": folder})
    return get_converted_folder(spark, output_location)


def get_converted_folder(spark: SparkSession, output_location: str) -> str:
    """Return the output folder of the latest committed conversion."""
    _, entry = CommitLog(spark, f"{output_location}/versions").latest()
    if not entry:
        raise LookupError(f"No conversion into {output_location} has finished")
    return f"{output_location}/{entry['folder']}"
