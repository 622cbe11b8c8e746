"""Tests for file import and export. The malformed lines are synthetic test data."""

from pathlib import Path

import pytest

from shelfkin.functions.times import to_datetime
from shelfkin.jobs import imports
from shelfkin.sources.csv_files import read_dataset
from shelfkin.sources.storage import Folder
from shelfkin.sources.text_files import read_lines
from shelfkin.sources.vector_files import export_vectors
from tests.awkward_tables import INVOICE_HEADER, TRIP_HEADER
from tests.comparison import collect_sorted_rows
from tests.conftest import NO_COALESCE_CONF, session_settings


def make_folder(
    parent: Path, files: dict[str, list[str]], name: str = "delivered"
) -> str:
    (parent / name).mkdir()
    for file_name, lines in files.items():
        (parent / name / file_name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(parent / name)


def test_lines_are_numbered_across_file_splits(spark, tmp_path, either_size):
    files = {
        "long a+b%.txt": [f"line {i}" if i % 9 else "" for i in range(900)],
        "short.txt": ["only"],
    }
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = collect_sorted_rows(read_lines(spark, make_folder(tmp_path, files)))
    assert actual == [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def test_invoice_import_preserves_strings_and_overwrites_on_rerun(
    spark, warehouse, tmp_path
):
    path = make_folder(
        tmp_path,
        {
            "a.csv": [
                INVOICE_HEADER,
                '007, x ,"A, ""B"" \\",""',
                " ",
                "1,2,3,4,5,6,7,8,9",
            ]
        },
    )
    for _ in range(2):
        table = imports.import_invoices(warehouse, path, "invoices")
        assert collect_sorted_rows(spark.table(table.name)) == [
            ("007", " x ", 'A, "B" \\', *[None] * 5),
            tuple("12345678"),
        ]


def test_invoice_lines_can_be_numbered_in_input_order(warehouse, tmp_path):
    path = make_folder(
        tmp_path,
        {
            "2.csv": [INVOICE_HEADER, "c", "", "a"],
            "1.csv": [INVOICE_HEADER, "d", ",", "b"],
        },
    )
    lines_df = imports.import_invoices(
        warehouse, path, "invoices", numbered=True
    ).read()
    assert collect_sorted_rows(lines_df.select("line_id", "invoice_no")) == list(
        enumerate(["d", None, "b", "c", "a"])
    )


def test_stop_words_are_imported_verbatim(warehouse, tmp_path):
    path = make_folder(
        tmp_path, {"words.csv": ["first", "", "  ", " It's ", "first", '"a,b']}
    )
    assert collect_sorted_rows(
        imports.import_stop_words(warehouse, path, "words").read()
    ) == [
        (" It's ",),
        ('"a,b',),
        ("first",),
        ("first",),
    ]


def test_schema_is_inferred_from_majority_of_values(spark, tmp_path):
    lines = [
        ",count,size,seen,note",
        "0,1,1,2022-01-01 00:00:00,x",
        "1,2,2.5,NA,y",
        "2,oops,NA,,3",
    ]
    df = read_dataset(spark, make_folder(tmp_path, {"a.csv": lines}))
    assert (
        df.schema.simpleString()
        == "struct<row_index:bigint,count:bigint,size:double,seen:timestamp,note:string>"
    )
    assert collect_sorted_rows(df) == [
        (0, 1, 1.0, to_datetime("2022-01-01"), "x"),
        (1, 2, 2.5, None, "y"),
        (2, None, None, None, "3"),
    ]


def test_trip_import_enforces_declared_schema(warehouse, tmp_path):
    path = make_folder(
        tmp_path,
        {"a.csv": [TRIP_HEADER, "0,,,3,4,1.5"], "b.csv": [TRIP_HEADER, "0,,,5,6,7"]},
    )
    expected = [
        (0, None, None, 3.0, 4.0, None, None),
        (0, None, None, 5.0, 6.0, 7, None),
    ]
    assert (
        collect_sorted_rows(imports.import_trips(warehouse, path, "trips").read())
        == expected
    )
    with pytest.raises(ValueError, match="Unsupported"):
        imports.import_trips(warehouse, path, "trips", "xlsx")


def test_trip_parsing_is_independent_of_other_rows_and_files(warehouse, tmp_path):
    lines = [
        TRIP_HEADER,
        "1,,,1,2,10001.0,9007199254740993",
        "2,,,1,2,10001.0,1.5",
        "3,,,1,2,7,2.5",
    ]
    path = make_folder(
        tmp_path,
        {"a.csv": [",short,header" + " " * 500, "0,,,1,2,3,4"], "b.csv": lines},
    )
    zip_codes_df = (
        imports.import_trips(warehouse, path, "trips")
        .read()
        .select("row_index", "pickup_zip", "dropoff_zip")
    )
    assert collect_sorted_rows(zip_codes_df) == [
        (0, 3, 4),
        (1, None, 9007199254740993),
        (2, None, None),
        (3, 7, None),
    ]


def test_export_is_globally_sorted_across_multiple_partitions(spark, tmp_path):
    vectors_df = spark.range(300).selectExpr(
        "concat('w', id) AS word", "array(id) AS vector"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        export_path = Path(export_vectors(vectors_df, 1, str(tmp_path / "export")))
    assert export_path.read_text().splitlines() == [
        "300 1",
        *sorted(f"w{i} {i}.0" for i in range(300)),
    ]
    assert len(list(export_path.parent.glob("_parts/*/part-*"))) > 3


def test_part_files_use_file_system_concat_when_supported(spark, tmp_path):
    folder = Folder(spark, make_folder(tmp_path, {"a": ["1"], "b": ["2", "3"]}))
    # The local file system supports concat only when its checksum wrapper is bypassed.
    folder._system = folder._system.getRawFileSystem()
    folder.join(["b", "a"], "both")
    assert folder.read_text("both") == "2\n3\n1\n"


def test_malformed_vector_lines_are_reported_by_file(warehouse, tmp_path):
    files = {
        "good.txt": ["9 2", "a 1 2 ", "a 3 4", "b 1", "c 1 1e99", " 1 2"],
        "headless.txt": ["a 1 2", "b 3 4"],
    }
    table = imports.import_vectors(
        warehouse, "vectors", headed_path=make_folder(tmp_path, files)
    )
    assert collect_sorted_rows(table.read()) == [("good.txt", "a", [1, 2])]
    assert collect_sorted_rows(warehouse.read("vectors_bad_lines")) == [
        ("good.txt", 4, "wrong_dimension"),
        ("good.txt", 5, "bad_number"),
        ("good.txt", 6, "no_word"),
        ("headless.txt", 2, "no_dimension"),
    ]


def test_vector_conversion_replaces_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "converted")
    imports.convert_vectors(
        spark, make_folder(tmp_path, {"old.txt": ["a 1"]}, "first"), output_dir
    )
    imports.convert_vectors(
        spark,
        make_folder(tmp_path, {"new.txt": ["红 1  2 ", "", "b"]}, "second"),
        output_dir,
    )
    files = {
        path.name: path.read_text(encoding="utf-8")
        for path in Path(imports.get_converted_folder(spark, output_dir)).glob("*.txt")
    }
    assert files == {"new.txt": "3 2\n红 1  2 \n\nb\n"}
