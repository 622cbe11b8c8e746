"""Named tables with atomic commits, so a failed write cannot corrupt them.

Spark's built-in overwrite deletes the old files before the new ones exist. Here every write goes to a new folder, a
commit log entry records which folders make up the table, and the catalog entry is then updated to point at them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfkin.runtime import new_scratch_path
from shelfkin.sources.storage import Folder, CommitLog

# Partition column for appendable tables. Holds the table version that added the row.
SEGMENT_COLUMN = "segment"
# Partition column for tables that are hash-partitioned by key. It is internal and dropped by Table.read.
BUCKET_COLUMN = "key_bucket"
FILE_FORMATS = ("parquet", "orc", "json")
TABLE_NAME = re.compile(
    r"(?:(?P<database>[a-z]\w*)\.)?(?P<table>[a-z]\w*)", re.ASCII | re.IGNORECASE
)


def read_path(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table from a path, in any format that the session supports."""
    if not path:
        raise ValueError("The input path must not be empty")
    return spark.read.format(file_format).load(path)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Snapshot:
    """A set of data folders, keyed by partition value. An unpartitioned table has one, under the key ``''``."""

    schema: StructType
    partition_column: str | None
    folders: Mapping[str, str]
    properties: Mapping[str, Any] = field(default_factory=dict)
    version: int = 0

    @property
    def file_format(self) -> str:
        return self.properties.get("format", "parquet")

    def only(self, partitions: Iterable[str]) -> Snapshot:
        return replace(
            self,
            folders={
                value: self.folders[value]
                for value in partitions
                if value in self.folders
            },
        )

    def check_columns(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if the column names or types of ``df`` differ from the snapshot's schema."""
        expected_types = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        if expected_types != dict(df.dtypes):
            raise ValueError(
                f"The table has the schema {expected_types}, but the new rows have {dict(df.dtypes)}"
            )


class Table:
    """A table in a :class:`Warehouse`. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, database: str, name: str, location: str):
        self.spark = spark
        self.name = f"{database}.{name}"
        self.location = location
        self._database = database
        self._identifier = f"`{database}`.`{name}`"
        self._mark = uuid.uuid5(uuid.NAMESPACE_URL, location).hex
        self._data = Folder(spark, f"{location}/data")
        self._journal = CommitLog(spark, f"{location}/versions")

    def snapshot(self) -> Snapshot | None:
        """Return the current snapshot, or ``None`` if the table has no commits or was dropped."""
        version, entry = self._journal.latest()
        if not entry:
            return None
        schema = StructType.fromJson(entry["schema"])
        return Snapshot(
            schema,
            entry["partition_column"],
            entry["folders"],
            entry["properties"],
            version,
        )

    def exists(self) -> bool:
        return self.snapshot() is not None

    def properties(self) -> Mapping[str, Any]:
        current = self.snapshot()
        return current.properties if current else {}

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot, by default the current one. Later writes do not affect the result."""
        snapshot = snapshot or self._required_snapshot()
        if not snapshot.folders:
            null_cols = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in snapshot.schema
            ]
            return self.spark.range(0).select(null_cols).drop(BUCKET_COLUMN)
        reader = self.spark.read.schema(snapshot.schema).option(
            "basePath", self._data.location
        )
        paths = [self._data / folder for folder in snapshot.folders.values()]
        return (
            reader.load(paths, snapshot.file_format)
            .to(snapshot.schema)
            .drop(BUCKET_COLUMN)
        )

    def replace(
        self,
        df: DataFrame,
        partition_column: str | None = None,
        properties: Mapping[str, Any] | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite the table with ``df``, regardless of its previous contents or file format."""
        current = self.snapshot()
        staged = self.stage(df, partition_column, file_format)
        self.commit(
            replace(staged, properties={**(properties or {}), **staged.properties}),
            current,
        )

    def create(self, df: DataFrame, partition_column: str | None = None) -> None:
        """Like :meth:`replace`, but fail if the table exists."""
        if self.exists():
            raise ValueError(f"Table {self.name} already exists")
        self.replace(df, partition_column)

    def append(
        self, df: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> None:
        """Append ``df`` as a new partition, without reading or rewriting existing rows."""
        current = self.snapshot()
        self.commit_partitions(self.stage_segment(df, current), current, properties)

    def compact(self) -> None:
        """Compact the small partitions created by appends into one, preserving the table properties."""
        current = self._required_snapshot()
        self.commit(
            replace(
                self.stage_segment(self.read(current), current),
                properties=current.properties,
            ),
            current,
        )

    def stage(
        self,
        df: DataFrame,
        partition_column: str | None = None,
        file_format: str = "parquet",
    ) -> Snapshot:
        """Write ``df`` to a new folder without committing it."""
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"Unsupported file format {file_format!r}; choose from {FILE_FORMATS}"
            )
        self._listed_properties()
        folder = f"write_id=w{uuid.uuid4().hex}"
        schema = df.schema.toNullable()
        properties = {} if file_format == "parquet" else {"format": file_format}
        df.write.save(self._data / folder, file_format, partitionBy=partition_column)
        if partition_column is None:
            return Snapshot(schema, None, {"": folder}, properties)
        folders = {
            unquote(name.partition("=")[2]): f"{folder}/{name}"
            for name in self._data.names(folder)
        }
        return Snapshot(schema, partition_column, folders, properties)

    def stage_segment(self, df: DataFrame, current: Snapshot | None) -> Snapshot:
        """Stage ``df`` as the next partition of an appendable table."""
        df = df.withColumn(SEGMENT_COLUMN, F.lit(current.version + 1 if current else 1))
        if current and current.folders:
            current.check_columns(df)
        return self.stage(df, SEGMENT_COLUMN)

    def commit_partitions(
        self,
        staged: Snapshot,
        current: Snapshot | None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Add or overwrite the staged partitions and the given properties, leaving all others unchanged."""
        base = current if current and current.folders else staged
        properties = {**(current.properties if current else {}), **(properties or {})}
        self.commit(
            replace(
                base, folders={**base.folders, **staged.folders}, properties=properties
            ),
            current,
        )

    def commit(self, snapshot: Snapshot, current: Snapshot | None) -> None:
        """Commit ``snapshot`` as the next version. Fails if another writer has committed since ``current``."""
        entry = {
            "schema": snapshot.schema.jsonValue(),
            "partition_column": snapshot.partition_column,
            "folders": dict(snapshot.folders),
            "properties": dict(snapshot.properties),
        }
        version, latest_entry = (
            (current.version, {}) if current else self._journal.latest()
        )
        if latest_entry:
            raise FileExistsError(f"Another writer has created {self.name}")
        published_entry = self._listed_entry()
        self._publish(
            replace(snapshot, version=self._journal.add(entry, after=version)),
            published_entry,
        )

    def refresh(self) -> DataFrame:
        """Sync the catalog entry, e.g. after a write by another session, and read the table by name."""
        self._publish(self._required_snapshot(), self._listed_entry())
        self.spark.catalog.refreshTable(self._identifier)
        return self.spark.table(self._identifier)

    def drop(self) -> None:
        """Drop the table from the catalog and write a tombstone to the commit log. Data files are retained."""
        if self._listed_properties():
            self.spark.sql(f"DROP TABLE {self._identifier}")
        if self.exists():
            self._journal.add({})

    def unused_folders(self) -> list[str]:
        """List folders from earlier versions and uncommitted writes, for a retention job to delete once expired."""
        current = self.snapshot()
        referenced = (
            {folder.partition("/")[0] for folder in current.folders.values()}
            if current
            else set()
        )
        return [
            self._data / name for name in self._data.names() if name not in referenced
        ]

    def _required_snapshot(self) -> Snapshot:
        current = self.snapshot()
        if current is None:
            raise LookupError(f"Table {self.name} does not exist")
        return current

    def _listed_entry(self) -> dict[str, Any]:
        """Return the commit log entry currently published in the catalog, or an empty dict if there is none."""
        version = self._listed_properties().get("shelfkin.version")
        return self._journal.entry(int(version)) if version else {}

    def _listed_properties(self) -> dict[str, str]:
        """Return the table's catalog properties, empty if unregistered. Fails if the name belongs to another table."""
        if not self.spark.catalog.tableExists(self._identifier):
            return {}
        catalog_properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._identifier}").collect()
        )
        if catalog_properties.get("shelfkin.table") != self._mark:
            raise ValueError(
                f"The name {self.name} is taken by a view, a managed table or one stored elsewhere"
            )
        return catalog_properties

    def _publish(self, snapshot: Snapshot, published_entry: Mapping[str, Any]) -> None:
        """Point an external catalog table at the snapshot, applying only the changes since ``published_entry``."""
        sql = self.spark.sql
        partition_column = snapshot.partition_column
        same_layout = (
            published_entry.get("schema"),
            published_entry.get("partition_column"),
        ) == (snapshot.schema.jsonValue(), partition_column)
        same_format = published_entry.get("properties", {}).get(
            "format"
        ) == snapshot.properties.get("format")
        if (
            same_layout
            and same_format
            and published_entry["folders"].keys() <= snapshot.folders.keys()
        ):
            registered_folders = published_entry["folders"]
        else:
            registered_folders = {} if partition_column else snapshot.folders
            sql(f"DROP TABLE IF EXISTS {self._identifier}")
            sql(
                f"CREATE DATABASE IF NOT EXISTS `{self._database}` LOCATION {_quote_sql_string(self.location.rpartition('/')[0])}"
            )
            sql(
                f"CREATE TABLE {self._identifier} ({snapshot.schema.toDDL()}) USING {snapshot.file_format} "
                + (
                    f"PARTITIONED BY (`{partition_column}`) "
                    if partition_column
                    else ""
                )
                + f"LOCATION {_quote_sql_string(self._data / registered_folders.get('', '_partitions'))} "
                + f"TBLPROPERTIES ('shelfkin.table' = '{self._mark}')"
            )

        new_partitions = []
        for value, folder in snapshot.folders.items():
            partition_spec = (
                f"PARTITION (`{partition_column}` = {_quote_sql_string(value)})"
                if partition_column
                else ""
            )
            if value not in registered_folders:
                new_partitions.append(
                    f"{partition_spec} LOCATION {_quote_sql_string(self._data / folder)}"
                )
            elif registered_folders[value] != folder:
                sql(
                    f"ALTER TABLE {self._identifier} {partition_spec} SET LOCATION {_quote_sql_string(self._data / folder)}"
                )
        if new_partitions:
            sql(
                f"ALTER TABLE {self._identifier} ADD IF NOT EXISTS {' '.join(new_partitions)}"
            )
        sql(
            f"ALTER TABLE {self._identifier} SET TBLPROPERTIES "
            f"('shelfkin.table' = '{self._mark}', 'shelfkin.version' = '{snapshot.version}')"
        )


class Warehouse:
    """A root folder for tables, stored as ``<root>/<database>/<table>``, and the models trained on them."""

    def __init__(self, spark: SparkSession, root: str, database: str = "shelfkin"):
        self.spark = spark
        self.root = Folder(spark, root).qualified()
        self.database = database

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with a unique database name in the session's shared scratch folder."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"shelfkin_{uuid.uuid4().hex[:12]}",
        )

    def table(self, name: str) -> Table:
        """Return a handle for ``table`` or ``database.table``. The table does not need to exist yet."""
        match = TABLE_NAME.fullmatch(name)
        if match is None:
            raise ValueError(f"Not a table name: {name!r}")
        database = (match["database"] or self.database).lower()
        table = match["table"].lower()
        return Table(self.spark, database, table, f"{self.root}/{database}/{table}")

    def read(self, source: str, file_format: str = "parquet") -> DataFrame:
        """Read ``source`` as a path if it contains a slash, else as a warehouse table, falling back to the catalog."""
        if "/" in source or not source:
            return read_path(self.spark, source, file_format)
        if TABLE_NAME.fullmatch(source):
            table = self.table(source)
            if current := table.snapshot():
                return table.read(current)
        return self.spark.table(source)

    def link(self, name: str, path: str, file_format: str = "parquet") -> str:
        """Register existing files as an external table without copying them, and return its qualified name."""
        database, _, table = self.table(name).name.partition(".")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(f'{self.root}/{database}')}"
        )
        self.spark.catalog.createTable(
            f"`{database}`.`{table}`", Folder(self.spark, path).qualified(), file_format
        )
        return f"{database}.{table}"

    def table_names(self, database: str | None = None) -> list[str]:
        """List the qualified names of the tables stored in a database."""
        database = database or self.database
        tables = (
            self.table(f"{database}.{name}")
            for name in Folder(self.spark, self.root).names(database)
        )
        return [table.name for table in tables if table.exists()]
