"""Tests for warehouse tables, feature tables and feature lookups."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfkin.features import trips
from shelfkin.features.products import InvoiceColumns, token_features
from shelfkin.features.store import FeatureLookup, TableKey, upsert, with_features
from shelfkin.functions.times import to_datetime
from shelfkin.jobs.features import write_features
from shelfkin.runtime import create_local_dataframe
from shelfkin.sources.storage import CommitLog
from shelfkin.sources.tables import BUCKET_COLUMN, Warehouse
from tests.comparison import assert_same_rows, collect_sorted_rows

KEY = TableKey(("key",))
PARTITIONED_KEY = TableKey(("key",), partition="part")


def make_keyed_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key int, part string, value int")


def test_table_is_readable_by_name_after_create_and_replace(spark, warehouse):
    table = warehouse.table("things")
    table.create(make_keyed_df(spark, (1, "a", 1)))
    original_df = table.read()
    table.replace(make_keyed_df(spark, (2, "b", 2)))
    assert collect_sorted_rows(spark.table(table.name)) == [(2, "b", 2)]
    table.replace(spark.range(1))
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {table.name}")) == [(0,)]
    assert collect_sorted_rows(original_df) == [(1, "a", 1)]
    assert warehouse.table_names() == [table.name]
    assert len(table.unused_folders()) == 2
    with pytest.raises(ValueError, match="already exists"):
        table.create(spark.range(1))


def test_table_can_be_reopened_after_catalog_entry_is_dropped(spark, warehouse):
    warehouse.table("things").append(spark.range(2))
    spark.sql(f"DROP TABLE {warehouse.database}.things")
    reopened = Warehouse(spark, warehouse.root, warehouse.database).table("things")
    assert collect_sorted_rows(reopened.refresh()) == [(0, 1), (1, 1)]
    reopened.append(spark.range(1))
    assert collect_sorted_rows(spark.table(reopened.name)) == [(0, 1), (0, 2), (1, 1)]


def test_compaction_preserves_rows_and_properties(spark, warehouse):
    table = warehouse.table("things")
    for count in (1, 0, 2):
        table.append(spark.range(count), {"last": count})
    table.compact()
    assert (collect_sorted_rows(spark.table(table.name)), table.properties()) == (
        [(0, 4), (0, 4), (1, 4)],
        {"last": 2},
    )


def test_commit_log_length_matches_commit_count(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "journal"))
    assert commit_log.latest() == (0, {})
    assert [(commit_log.add({"n": n}), len(commit_log)) for n in range(1, 19)] == [
        (n, n) for n in range(1, 19)
    ]


def test_drop_preserves_data_files_and_allows_name_reuse(spark, warehouse):
    table = warehouse.table("things")
    table.replace(spark.range(3))
    original_df = table.read()
    table.drop()
    assert not table.exists() and not spark.catalog.tableExists(table.name)
    assert original_df.count() == 3
    table.create(spark.range(1))
    assert table.read().count() == 1


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse):
    spark.sql(f"CREATE DATABASE {warehouse.database}")
    spark.range(3).write.saveAsTable(f"{warehouse.database}.theirs")
    with pytest.raises(ValueError, match="managed table"):
        warehouse.table("theirs").replace(spark.range(1))
    assert warehouse.read(f"{warehouse.database}.theirs").count() == 3


def test_external_table_name_conflict_fails_before_writing(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    name = warehouse.link("features", str(tmp_path / "theirs"))
    table = warehouse.table("features")
    for operation in (
        lambda: upsert(table, make_keyed_df(spark, (1, "a", 1)), KEY),
        table.drop,
    ):
        with pytest.raises(ValueError, match="is taken"):
            operation()
    assert (
        collect_sorted_rows(spark.table(name)) == [(0,), (1,), (2,)]
        and table.unused_folders() == []
    )


def test_replace_can_change_file_format(spark, warehouse):
    table = warehouse.table("things")
    df = spark.range(2).selectExpr("id", "array(named_struct('a', id)) AS nested")
    for file_format in ("orc", "json", "parquet"):
        table.replace(df, file_format=file_format)
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(spark.table(table.name))
            == collect_sorted_rows(df)
        )
        assert all(path.endswith(file_format) for path in table.read().inputFiles())
    with pytest.raises(ValueError, match="Unsupported"):
        table.replace(df, file_format="xlsx")


def test_commit_fails_on_concurrent_write_conflict(spark, warehouse):
    table = warehouse.table("things")
    table.replace(spark.range(1))
    base_snapshot = table.snapshot()
    staged = table.stage(spark.range(2))
    table.replace(spark.range(3))
    with pytest.raises(FileExistsError):
        table.commit(staged, base_snapshot)
    assert table.read().count() == 3


@pytest.mark.parametrize("key", [KEY, PARTITIONED_KEY], ids=["plain", "partitioned"])
def test_upsert_merges_rows_and_is_idempotent(spark, warehouse, key):
    table = warehouse.table("features")
    upsert(
        table, make_keyed_df(spark, (1, "a", 1), (2, "b/'c", 1), (3, "b/'c", 1)), key
    )
    for _ in range(2):
        upsert(table, make_keyed_df(spark, (2, "b/'c", None), (4, "d", 2)), key)
        expected = [(1, "a", 1), (2, "b/'c", None), (3, "b/'c", 1), (4, "d", 2)]
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(
                spark.table(table.name).select("key", "part", "value")
            )
            == expected
        )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("features")
    upsert(table, make_keyed_df(spark, (1, "a", 1), (2, "b", 1)), PARTITIONED_KEY)
    original_folders = table.snapshot().folders
    upsert(table, make_keyed_df(spark, (2, "b", 2)), PARTITIONED_KEY)
    assert [
        table.snapshot().folders[partition] == original_folders[partition]
        for partition in "ab"
    ] == [True, False]


def test_upsert_with_one_changed_row_rewrites_one_bucket(spark, warehouse):
    table = warehouse.table("features")
    rows = [(key, "a", 1) for key in range(100)]
    upsert(table, make_keyed_df(spark, *rows), KEY)
    original_folders, rows[7] = table.snapshot().folders, (7, "a", None)
    upsert(table, make_keyed_df(spark, *rows), KEY)
    assert (
        len(original_folders) > 4
        and len(table.snapshot().folders.items() - original_folders.items()) == 1
    )
    assert collect_sorted_rows(table.read()) == rows


def test_token_features_support_custom_column_names(spark, warehouse):
    schema = "InvoiceNo string, StockCode int, Description string, Quantity string, InvoiceDate string"
    create_local_dataframe(
        spark, [("7", 4711, "A RED Mug", "6", "12/1/21 8:26")], schema
    ).createOrReplaceTempView("own_lines")
    definition = token_features(
        columns=InvoiceColumns("StockCode", "Description", order=(), time="InvoiceDate")
    )
    table = write_features(
        warehouse,
        "own_lines",
        "features",
        definition,
        start="2021-12-01",
        end="2022-01-01",
    )
    assert collect_sorted_rows(table.read()) == [("4711", "A RED Mug", ["red", "mug"])]


@pytest.mark.parametrize(
    ("change", "key", "message"),
    [
        (lambda df: df.union(df), KEY, "repeated_key"),
        (lambda df: df.withColumn("key", F.lit(None).cast("int")), KEY, "null_key"),
        (lambda df: df.withColumn("value", F.lit("text")), KEY, "schema"),
        (lambda df: df, TableKey(("value",)), "another key"),
        (
            lambda df: df.withColumn(
                "value", F.raise_error(F.lit("task lost")).cast("int")
            ),
            KEY,
            "task lost",
        ),
    ],
)
def test_rejected_or_failed_upsert_leaves_table_unchanged(
    spark, warehouse, change, key, message
):
    table = warehouse.table("features")
    upsert(table, make_keyed_df(spark, (1, "a", 1)), KEY)
    with pytest.raises(Exception, match=message):
        upsert(table, change(make_keyed_df(spark, (1, "a", 2))), key)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name).drop(BUCKET_COLUMN))
        == [(1, "a", 1)]
    )


def test_upsert_interrupted_before_commit_can_be_retried(spark, warehouse, monkeypatch):
    table = warehouse.table("features")
    upsert(table, make_keyed_df(spark, (1, "a", 1)), PARTITIONED_KEY)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "add", lambda *_, **__: 1 / 0)
        upsert(table, make_keyed_df(spark, (1, "a", 2)), PARTITIONED_KEY)
    assert collect_sorted_rows(table.read()) == [(1, "a", 1)]
    upsert(table, make_keyed_df(spark, (1, "a", 2)), PARTITIONED_KEY)
    assert collect_sorted_rows(table.read()) == [(1, "a", 2)]


def test_upsert_with_duplicate_keys_does_not_create_table(spark, warehouse):
    table = warehouse.table("features")
    with pytest.raises(ValueError, match="repeated"):
        upsert(table, make_keyed_df(spark, (1, "a", 1), (1, "a", 1)), KEY)
    assert not table.exists() and not spark.catalog.tableExists(table.name)


@pytest.mark.parametrize(
    ("path", "name"), [("", "features"), ("/somewhere", ""), ("/somewhere", "a.b.c")]
)
def test_write_features_rejects_empty_or_malformed_names(spark, warehouse, path, name):
    with pytest.raises(ValueError):
        write_features(warehouse, path, name, token_features())


def test_trip_falls_in_four_pickup_windows_and_one_dropoff_window(spark):
    schema = f"{trips.PICKUP_TIME_COL} timestamp, pickup_zip bigint, dropoff_zip bigint, fare_amount bigint"
    trip_df = create_local_dataframe(
        spark, [(to_datetime("2022-01-10"), 7, 8, 100)], schema
    )
    window_ends = [
        to_datetime(f"2022-01-10 {time_of_day}")
        for time_of_day in ("00:15", "00:30", "00:45", "01:00")
    ]
    assert collect_sorted_rows(
        trips.pickup_features().over(trip_df, "2022-01-01", "2022-01-15")
    ) == [(7, end, "2022-01", 100, 1) for end in window_ends]
    assert collect_sorted_rows(
        trips.dropoff_features(trips.PICKUP_TIME_COL).over(trip_df)
    ) == [(8, window_ends[1], "2022-01", 1, 1)]


def test_incremental_runs_over_adjacent_ranges_write_no_partial_windows(
    spark, warehouse, awkward_dir
):
    path = f"{awkward_dir}/taxi_trips.parquet"
    definition = trips.pickup_features()
    cutoff = "2022-01-15 00:07"
    write_features(warehouse, path, "pickups", definition, end=cutoff)
    table = write_features(
        warehouse,
        path,
        "pickups",
        definition,
        keys=["zip", trips.PICKUP_TIME_COL],
        start=cutoff,
        end="",
    )
    assert_same_rows(table.read(), definition.over(spark.read.parquet(path)))


def test_feature_lookups_do_not_drop_or_duplicate_rows(spark, warehouse, either_size):
    upsert(
        warehouse.table("features"),
        make_keyed_df(spark, (1, "a", 10), (2, "b", None)),
        KEY,
    )
    df = create_local_dataframe(
        spark,
        [(1, "x"), (1, "x"), (2, "y"), (3, "z"), (None, "n")],
        "wanted int, label string",
    )
    lookup = FeatureLookup("features", ["value"], ["wanted"], found_flag="found")
    expected = [
        ("n", None, False),
        ("x", 10, True),
        ("x", 10, True),
        ("y", None, True),
        ("z", None, False),
    ]
    assert (
        collect_sorted_rows(with_features(warehouse, df, [lookup], exclude=["wanted"]))
        == expected
    )
    with pytest.raises(ValueError, match="is keyed by"):
        with_features(
            warehouse,
            df,
            [FeatureLookup("features", ["value"], ["wanted"], time="label")],
        )


def test_read_and_link_support_non_parquet_sources(spark, warehouse, tmp_path: Path):
    spark.range(3).write.orc(str(tmp_path / "numbers"))
    assert warehouse.read(str(tmp_path / "numbers"), "orc").count() == 3
    assert (
        spark.table(warehouse.link("numbers", str(tmp_path / "numbers"), "orc")).count()
        == 3
    )
