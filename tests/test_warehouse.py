"""Tests for versioned warehouse tables, the commit log and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from larder import scratch
from larder.sources.storage import CommitLog
from tests.comparing import values
from tests.records import day

MONDAY = day("2025-08-04")
TUESDAY = day("2025-08-05")


@pytest.fixture
def table(warehouse):
    return warehouse.table("layer.things")


@pytest.fixture
def things(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "day date, name string")


def test_unbuilt_table_raises_and_empty_table_keeps_schema(table, things):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        table.read()
    table.replace(things(), "day")
    assert (table.read().dtypes, table.read().count()) == (things().dtypes, 0)


def test_amend_overwrites_only_specified_partitions(table, things):
    table.replace(
        things((MONDAY, "kept"), (TUESDAY, "dropped"), (None, "replaced")), "day"
    )
    monday_files = table.read([MONDAY]).inputFiles()
    table.amend(things((None, "new")), "day", replace_days={TUESDAY, None})
    assert values(table.read()) == [(MONDAY, "kept"), (None, "new")]
    assert table.read([MONDAY]).inputFiles() == monday_files
    assert table.days_changed_since(1) == {TUESDAY, None}


def test_reader_keeps_snapshot_and_never_sees_uncommitted_write(
    table, things, stop_before_publishing
):
    table.replace(things((MONDAY, "first")))
    snapshot_df = table.read()
    stop_before_publishing("things")
    with pytest.raises(InterruptedError):
        table.replace(things((MONDAY, "stopped")))
    assert values(table.read(), "name") == ["first"]
    table.replace(things((MONDAY, "second")))
    assert (values(snapshot_df, "name"), values(table.read(), "name")) == (
        ["first"],
        ["second"],
    )


def test_append_once_is_idempotent_per_batch_id(table, things):
    for batch_id in (0, 0, 1, 2, 2, 3):
        table.append_once(things((MONDAY, str(batch_id))), "day", batch_id)
    assert values(table.read(), "name") == ["0", "1", "2", "3"]


def test_fragmented_partition_is_not_rewritten_until_compaction(spark, table):
    def append_row(partition_date, name):
        table.amend(
            spark.sql("SELECT ? AS day, ? AS name", [partition_date, name]), "day"
        )

    for i in range(17):
        append_row(MONDAY, str(i))
    append_row(TUESDAY, "other")
    assert table.days_changed_since(17) == {TUESDAY}
    rows = values(table.read())
    assert table.compact() == {MONDAY}
    assert (values(table.read()), len(table.version().writes)) == (rows, 2)


def test_superseded_folders_contain_exactly_the_unreferenced_files(table, things):
    table.replace(things((MONDAY, "gone")))
    table.replace(things((MONDAY, "kept"), (TUESDAY, "gone")), "day")
    table.amend(things((TUESDAY, "kept")), "day", [TUESDAY])
    superseded_files = {
        file
        for folder in table.superseded_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    active_files = {
        Path(file.removeprefix("file://")) for file in table.read().inputFiles()
    }
    assert (
        superseded_files
        == set(Path(table.location.path).rglob("*.parquet")) - active_files
    )


def test_rejects_appends_to_table_written_by_another_job_type(table, things):
    table.replace(things((MONDAY, "a")))
    with pytest.raises(ValueError, match="another kind of job"):
        table.amend(things((MONDAY, "b")), "day")
    with pytest.raises(ValueError, match="another kind of job"):
        table.append_once(things((MONDAY, "a")), None, batch=0)


def test_commit_log_finds_latest_version(warehouse):
    commit_log = CommitLog(warehouse.location / "journal")
    for version in range(10):
        assert commit_log.last_number() == version
        commit_log.add(version + 1, {})


def test_two_writers_cannot_commit_same_version(warehouse):
    commit_log = CommitLog(warehouse.location / "journal")
    commit_log.add(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        commit_log.add(1, {"writer": "second"})
    assert (commit_log.last_number(), commit_log.read(1)) == (1, {"writer": "first"})


def test_temporary_files_are_written_to_scratch_root_and_deleted_on_exit(spark):
    with scratch.saved_briefly(spark.range(3)) as df:
        files = [Path(file.removeprefix("file://")) for file in df.inputFiles()]
        assert values(df, "id") == [0, 1, 2]
        assert all(
            file.is_relative_to(scratch.get_scratch_root(spark).removeprefix("file:"))
            for file in files
        )
    assert not any(file.exists() for file in files)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_cluster_session({}))
