"""Shared fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from larder.session import get_session
from larder.sources.raw import LandingZone, TableFolder
from larder.sources.storage import CommitLog
from larder.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.records import Record, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A Spark session in a time zone with DST, to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """A function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small edge-case tables with many nulls, ties, duplicates and boundary timestamps."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., TableFolder]:
    """A factory that writes records to a directory of raw tables; unspecified tables are empty."""

    def make_tables(**records: list[Record]) -> TableFolder:
        return TableFolder(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **records)
        )

    return make_tables


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingZone:
    """An empty landing zone."""
    return LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def stop_before_publishing(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """A function that simulates a crash in a table's next write, after writing files but before committing."""
    original_add = CommitLog.add

    def inject_failure(table_name: str) -> None:
        def add_or_fail(commit_log: CommitLog, version: int, entry: dict) -> None:
            if f"/{table_name}/" in commit_log.folder.path:
                monkeypatch.setattr(CommitLog, "add", original_add)
                raise InterruptedError("stopped on purpose")
            original_add(commit_log, version, entry)

        monkeypatch.setattr(CommitLog, "add", add_or_fail)

    return inject_failure
