"""Versioned tables on plain Parquet.

Writes never modify existing files. Spark writes to a new directory, and only then is a small JSON commit
added that lists the writes making up the table. As a result, readers never see a partial write, a job can
read the table it is updating, and a job that fails at any point can safely be rerun.

Data files are stored in a hidden directory, so reading the table's path directly fails instead of also
returning old versions. Other Spark applications read a table through its catalog name.

Each table supports one writer at a time. This module never deletes data: :meth:`Table.superseded_folders`
lists the directories that a retention job can remove once no reader needs them.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from larder.operators.changelog import DELETED_COLUMN, drop_soft_deleted
from larder.operators.frames import create_empty_df
from larder.sources.days import repartition_by_day, get_small_partition_session
from larder.sources.storage import CommitLog, Location

_WRITE_ID = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A scan cannot split a row group, so keep row groups small to let large files be copied in small tasks.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": "250000",
}

# A partition value: a date, or a bucket number for tables that are bucketed by key.
Day = date | int | None
Days = Collection[Day]


@dataclass(frozen=True)
class WriteEntry:
    """A single write and its partitions that are still active. For an unpartitioned table, ``days`` is ``[None]``."""

    id: str
    days: list[Day]


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table after a write. ``marks`` is writer metadata, committed atomically with the data."""

    number: int = 0
    schema: dict[str, Any] | None = None
    day_column: str | None = None
    writes: list[WriteEntry] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The stored column names, in schema order."""
        return StructType.fromJson(self.schema).names if self.schema else []

    @property
    def pieces(self) -> set[tuple[str, Day]]:
        """The active ``(write ID, partition value)`` pairs in this version."""
        return {(write.id, day) for write in self.writes for day in write.days}


class Table:
    """A versioned Parquet table. If partitioned by a ``day_column``, individual days can be read and overwritten.

    If ``catalog_name`` is set, each commit updates that view to point to the new version.
    """

    def __init__(self, location: Location, catalog_name: str | None = None) -> None:
        self.location = location
        self.catalog_name = catalog_name
        self._files = location / "_files"
        self._journal = CommitLog(location / "_versions")

    def version(self, version_number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default. Version 0 is the table before its first write."""
        version_number = (
            self._journal.last_number() if version_number is None else version_number
        )
        if not version_number:
            return TableVersion()
        commit = self._journal.read(version_number)
        for write in commit["writes"]:
            write["days"] = [day and _parse_day(str(day)) for day in write["days"]]
        return TableVersion(
            **commit | {"writes": [WriteEntry(**write) for write in commit["writes"]]}
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._journal.last_number() > 0

    def days(self) -> set[Day]:
        """Return the partitions that contain data."""
        return {day for _, day in self.version().pieces}

    def days_changed_since(self, version_number: int) -> set[Day]:
        """Return the partitions that were written or dropped after the given version."""
        return {
            day
            for _, day in self.version().pieces ^ self.version(version_number).pieces
        }

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table, or only the given partitions, excluding soft-deleted rows."""
        return drop_soft_deleted(self.stored(days))

    def stored(self, days: Days | None = None) -> DataFrame:
        """Like :meth:`read`, but include the tombstones and internal metadata columns that merges need."""
        version = self.version()
        spark = self.location.spark
        if not version.number:
            raise FileNotFoundError(
                f"The table {self.location.path} has not been built"
            )
        schema = StructType.fromJson(version.schema)
        day_column = version.day_column
        writes = (
            version.writes
            if days is None
            else _filter_writes_by_days(version.writes, days, keep=True)
        )
        if not writes:
            return create_empty_df(spark, schema)
        paths = (
            self._day_folder(write, day_column, day).path
            for write in writes
            for day in write.days
        )
        reader = spark.read.schema(
            StructType(schema.fields[:]).add(_WRITE_ID, "string")
        )
        return (
            reader.option("basePath", self._files.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def for_copying(self, days: Days | None = None) -> DataFrame:
        """Like :meth:`stored`, but with scan partitions small enough for a day-partitioned write without a shuffle."""
        if days is not None and not days:
            return self.stored(days)
        return Table(
            Location(
                get_small_partition_session(self.location.spark), self.location.path
            )
        ).stored(days)

    def replace(
        self,
        df: DataFrame,
        day_column: str | None = None,
        marks: Mapping[str, Any] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table with ``df``. Set ``arranged`` to skip the shuffle if it is already clustered by day."""
        version_number = self._journal.last_number() + 1
        writes = self._write(df, day_column, arranged)
        self._publish(
            TableVersion(
                version_number,
                df.schema.jsonValue(),
                day_column,
                writes,
                dict(marks or {}),
            )
        )

    def amend(
        self,
        df: DataFrame,
        day_column: str | None,
        replace_days: Days = (),
        marks: Mapping[str, Any] | None = None,
        arranged: bool = False,
        staying: DataFrame | None = None,
    ) -> None:
        """Drop the ``replace_days`` partitions and append ``df``, whose rows may belong to any partition.

        ``staying`` holds the rows from :meth:`for_copying` to retain in those partitions; they are copied without
        a shuffle. Set ``arranged`` to also skip the shuffle for ``df`` when it is already clustered by day.
        """
        self.check_fits(df, day_column)
        current = self.version()
        df = df.select(*current.columns or df.columns)
        writes = _filter_writes_by_days(
            current.writes, replace_days, keep=False
        ) + self._write(df, day_column, arranged)
        if replace_days and staying is not None:
            writes += self._write(
                staying.select(*df.columns), day_column, arranged=True
            )
        marks = {**current.marks, **(marks or {})}
        if not current.number or (writes, marks) != (current.writes, current.marks):
            self._publish(
                TableVersion(
                    current.number + 1, df.schema.jsonValue(), day_column, writes, marks
                )
            )

    def compact(self, min_writes: int = 2) -> set[Day]:
        """Compact each partition that spans at least ``min_writes`` writes, and return those partitions.

        The data is unchanged, but the partitions count as modified, so the next load recomputes downstream data.
        """
        current = self.version()
        writes_per_day = Counter(day for _, day in current.pieces)
        if fragmented_days := {
            day
            for day, write_count in writes_per_day.items()
            if write_count >= min_writes
        }:
            self.amend(
                self.stored(fragmented_days),
                current.day_column,
                replace_days=fragmented_days,
            )
        return fragmented_days

    def append_once(self, df: DataFrame, day_column: str | None, batch: int) -> None:
        """Append a batch idempotently, skipping it if it is a replay of the last committed batch after a restart."""
        current = self.version()
        if current.number and "batch" not in current.marks:
            raise self._foreign_writer()
        if current.marks.get("batch") != batch:
            self.amend(df, day_column, marks={"batch": batch})

    def check_fits(self, df: DataFrame, day_column: str | None) -> None:
        """Raise if the table has different columns or partitioning, e.g. because another kind of job wrote it."""
        current = self.version()
        if current.number and (
            current.day_column != day_column or set(current.columns) != set(df.columns)
        ):
            raise self._foreign_writer()

    def register(self) -> None:
        """Point the ``catalog_name`` view at the current version.

        The view references only Parquet directories, so readers do not need this package.
        """
        version = self.version()
        column_types = {
            _quote_identifier(column.name): column.dataType.simpleString()
            for column in StructType.fromJson(version.schema)
        }
        visible_types = {
            name: data_type
            for name, data_type in column_types.items()
            if not name.startswith("`_")
        }

        def build_select(write: WriteEntry) -> str:
            conditions = (
                [f"NOT {DELETED_COLUMN}"] if DELETED_COLUMN in version.columns else []
            )
            if version.day_column:
                day_column = _quote_identifier(version.day_column)
                day_literals = ", ".join(
                    f"CAST('{day}' AS {column_types[day_column]})"
                    for day in write.days
                    if day is not None
                )
                conditions.append(
                    f"({day_column} IN ({day_literals or 'NULL'}) OR {day_column} IS NULL AND {None in write.days})"
                )
            columns = ", ".join(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in visible_types.items()
            )
            quoted_path = _quote_identifier(self._folder(write.id).uri())
            return f"SELECT {columns} FROM parquet.{quoted_path} WHERE {' AND '.join(conditions) or 'true'}"

        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in visible_types.items()
        )
        query = (
            " UNION ALL ".join(map(build_select, version.writes))
            or f"SELECT {null_columns} LIMIT 0"
        )
        self.location.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name} AS {query}"
        )

    def superseded_folders(self) -> list[str]:
        """List the directories left by old versions and aborted writes. Call only while no write is in progress."""
        current = self.version()
        unreferenced_dirs = {self._files / name for name in self._files.names()}
        for write in current.writes:
            write_dir = self._folder(write.id)
            unreferenced_dirs.remove(write_dir)
            if current.day_column:
                unreferenced_dirs |= {write_dir / name for name in write_dir.names()}
                unreferenced_dirs -= {
                    self._day_folder(write, current.day_column, day)
                    for day in write.days
                }
        return sorted(directory.path for directory in unreferenced_dirs)

    def _write(
        self, df: DataFrame, day_column: str | None, arranged: bool = False
    ) -> list[WriteEntry]:
        """Write ``df`` to a new directory. Returns an empty list if a partitioned write produces no partitions."""
        write_id = uuid.uuid4().hex
        write_dir = self._folder(write_id)
        if day_column is None:
            df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(write_dir.path)
            return [WriteEntry(write_id, [None])]
        df = df if arranged else repartition_by_day(df, day_column)
        df.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(day_column).parquet(
            write_dir.path
        )
        days = [
            _parse_day(partition_dir.partition("=")[2])
            for partition_dir in write_dir.names()
        ]
        return [WriteEntry(write_id, days)] if days else []

    def _folder(self, write_id: str) -> Location:
        return self._files / f"{_WRITE_ID}={write_id}"

    def _day_folder(
        self, write: WriteEntry, day_column: str | None, day: Day
    ) -> Location:
        write_dir = self._folder(write.id)
        return (
            write_dir / f"{day_column}={_NULL_PARTITION if day is None else day}"
            if day_column
            else write_dir
        )

    def _foreign_writer(self) -> ValueError:
        return ValueError(
            f"{self.location.path} was written by another kind of job, so this one cannot add to it"
        )

    def _publish(self, version: TableVersion) -> None:
        self._journal.add(version.number, asdict(version))
        if self.catalog_name:
            self.register()


def _parse_day(value: str) -> Day:
    if value == _NULL_PARTITION:
        return None
    return int(value) if value.isdigit() else date.fromisoformat(value)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _filter_writes_by_days(
    writes: Iterable[WriteEntry], days: Days, keep: bool
) -> list[WriteEntry]:
    """Restrict each write to ``days``, or exclude them if ``keep`` is false. Writes left with no days are dropped."""
    filtered_writes = (
        WriteEntry(write.id, [day for day in write.days if (day in days) == keep])
        for write in writes
    )
    return [write for write in filtered_writes if write.days]
