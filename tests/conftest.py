from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import chdir, contextmanager, suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfkin.runtime import BROADCAST_BYTES, TASK_ROWS, TILE_ROWS
from shelfkin.session import build_session
from shelfkin.sources.tables import Warehouse
from tests.awkward_tables import write_tables

# Lower the thresholds so that a few hundred rows exercise the code paths for tables too large to broadcast.
LARGE_INPUT_CONF = {BROADCAST_BYTES.key: "0", TASK_ROWS.key: "50", TILE_ROWS.key: "40"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.local.dir": str(base_dir / "local"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    # Start outside the repository so Python workers cannot import this package, simulating executors that lack it.
    with chdir(base_dir):
        session = build_session("shelfkin-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def session_settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test once with the default config and once with ``LARGE_INPUT_CONF``."""
    with session_settings(spark, LARGE_INPUT_CONF if request.param == "large" else {}):
        yield


@pytest.fixture
def stored_columns(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[set[str]]:
    """Record the columns of each DataFrame that is checkpointed during a test."""
    df_class, column_sets = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: column_sets.append(set(df.columns)) or checkpoint(df),
    )
    return column_sets


@pytest.fixture
def shuffled_bytes(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the total size of the test's shuffle files that are still on disk."""
    local_dirs = os.environ.get(
        "SPARK_LOCAL_DIRS", spark.conf.get("spark.local.dir")
    ).split(",")

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("blockmgr-*/*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_file_sizes()
    return lambda: sum(
        size for path, size in get_file_sizes().items() if path not in existing_files
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(scope="session")
def scattered_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("scattered"), files=3)
