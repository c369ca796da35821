"""Detection of unreadable Parquet files before a job reads them.

Spark's ``ignoreCorruptFiles`` does not report which files it skipped, keeps the rows read before the
corruption, and also hides transient network errors. Instead, the executors list every file and read
its footer, which also yields exact row counts without scanning any data.
"""

import io
import logging
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.scratch import materialize
from larder.sources.raw import RawData
from larder.sources.storage import Location
from larder.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKIPPED_FILES_TABLE = "reports.skipped_files"

_FILE_LISTING_SCHEMA = (
    "feed string, partition_dir string, path string, byte_count bigint"
)
_FILE_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "feed": "string",
        "partition_dir": "string",
        "path": "string",
        "byte_count": "int64",
    }
)

_READ_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class FileValidationResult:
    """File inventory and validation results for a set of feeds.

    ``files`` has one row per file: ``feed``, ``partition_dir``, ``path``, ``byte_count``, and either its
    ``row_count`` or the ``error`` that makes it unreadable. An empty partition directory has one row with a
    null path, and a missing feed counts as one unreadable file. ``raw`` reads only the valid files.
    """

    files: DataFrame
    raw: RawData

    def unreadable(self) -> DataFrame:
        """Return the files that ``raw`` skips, with the error for each."""
        return self.files.where(F.col("error").isNotNull()).select(
            "feed", "partition_dir", "path", "error"
        )


def validate_files(
    raw: RawData, feeds: Sequence[str], verify_pages: bool = False
) -> FileValidationResult:
    """Validate every file in ``feeds`` and log each unreadable one.

    Footer checks detect truncated, empty and non-Parquet files. ``verify_pages`` also decodes all data to
    detect corrupt pages; without it, such corruption fails the job that reads the file.
    """
    files_df = materialize(_list_and_inspect_files(raw, feeds, verify_pages))
    feeds_with_errors = set()
    for file in (
        files_df.where(F.col("error").isNotNull()).hint("rebalance").toLocalIterator()
    ):
        log.warning("Skipping unreadable file %s: %s", file.path, file.error)
        feeds_with_errors.add(file.feed)
    readable_paths = {
        feed: _readable_paths(raw, feed, files_df) for feed in feeds_with_errors
    }
    return FileValidationResult(
        files_df, replace(raw, readable={**raw.readable, **readable_paths})
    )


def skip_unreadable(
    raw: RawData, feeds: Sequence[str], warehouse: Warehouse, verify_pages: bool = False
) -> FileValidationResult:
    """Validate the input of a job that skips unreadable files, and record those files in ``SKIPPED_FILES_TABLE``."""
    result = validate_files(raw, feeds, verify_pages)
    skipped_df = result.unreadable().withColumn("skipped_at", F.current_timestamp())
    if not skipped_df.isEmpty():
        warehouse.table(SKIPPED_FILES_TABLE).amend(skipped_df, None)
    return result


def _list_and_inspect_files(
    raw: RawData, feeds: Sequence[str], verify_pages: bool
) -> DataFrame:
    uri = Location(raw.spark, raw.root).uri().replace("s3a://", "s3://", 1)
    storage, root = FileSystem.from_uri(quote(uri, safe="/:@"))
    root = root.rstrip("/") + "/"
    entries = [
        (feed, path)
        for feed in feeds
        for path in _list_top_level_paths(storage, root, raw, feed)
    ]
    table = pa.table(
        {"feed": [feed for feed, _ in entries], "path": [path for _, path in entries]}
    )
    return (
        raw.spark.createDataFrame(table, "feed string, path string")
        .mapInArrow(partial(_list_files, storage, root), _FILE_LISTING_SCHEMA)
        .repartition(raw.spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(
            partial(_inspect_files, storage, root, verify_pages),
            f"{_FILE_LISTING_SCHEMA}, row_count bigint, error string",
        )
    )


def _readable_paths(raw: RawData, feed: str, files_df: DataFrame) -> list[str]:
    """Return error-free partition directories and the valid files of the rest: never more than Spark would list."""
    files_df = files_df.where(F.col("feed") == feed)
    partition_status_df = files_df.groupBy("partition_dir").agg(
        (F.count("error") == 0).alias("is_sound")
    )
    partition_path = F.concat(F.lit(raw.relative_path(feed) + "/"), "partition_dir")
    paths_df = (
        files_df.where(F.col("error").isNull())
        .join(partition_status_df, "partition_dir", "left")
        .select(F.when(F.col("is_sound"), partition_path).otherwise(F.col("path")))
        .distinct()
    )
    return sorted(row[0] for row in paths_df.collect())


def _list_top_level_paths(
    storage: FileSystem, root: str, raw: RawData, feed: str
) -> list[str]:
    """List the partitions or files that ``raw`` would read, or the feed's path if it is a single file or missing."""
    if feed in raw.readable:
        return [root + path for path in raw.readable[feed]]
    path = root + raw.relative_path(feed)
    if storage.get_file_info(path).type != FileType.Directory:
        return [path]
    return [info.path for info in _list_visible_entries(storage, path, recursive=False)]


def _list_visible_entries(
    storage: FileSystem, directory: str, recursive: bool
) -> list[FileInfo]:
    """List a directory, excluding the marker files, checksums and uncommitted output that Spark ignores."""
    file_infos = storage.get_file_info(FileSelector(directory, recursive=recursive))
    return [
        info
        for info in file_infos
        if not any(prefix in info.path[len(directory) :] for prefix in ("/_", "/."))
    ]


def _list_files(
    storage: FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            entry_info = storage.get_file_info(entry["path"])
            is_directory = entry_info.type == FileType.Directory
            file_infos = (
                _list_visible_entries(storage, entry_info.path, recursive=True)
                if is_directory
                else [entry_info]
            )
            files = [info for info in file_infos if info.type != FileType.Directory]
            base_row = {
                "feed": entry["feed"],
                "partition_dir": entry_info.base_name if is_directory else None,
            }
            rows = [
                {
                    **base_row,
                    "path": info.path.removeprefix(root),
                    "byte_count": info.size,
                }
                for info in files
            ]
            yield pa.RecordBatch.from_pylist(
                rows or [base_row], _FILE_LISTING_ARROW_SCHEMA
            )


def _inspect_files(
    storage: FileSystem,
    root: str,
    verify_pages: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            (
                _inspect_file(
                    storage, root + file["path"], file["byte_count"], verify_pages
                )
                if file["path"]
                else (0, None)
            )
            for file in batch.to_pylist()
        ]
        batch = batch.append_column(
            "row_count", pa.array([row_count for row_count, _ in results], pa.int64())
        )
        yield batch.append_column(
            "error", pa.array([error for _, error in results], pa.string())
        )


class _ErrorTrackingFile(io.RawIOBase):
    """File wrapper that records read errors, since the Parquet reader reports them the same way as corruption."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.seek = file.seek
        self.tell = file.tell
        self._file = file
        self.failure: OSError | None = None

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            self.failure = error
            raise


def _inspect_file(
    storage: FileSystem, path: str, size: int | None, verify_pages: bool
) -> tuple[int | None, str | None]:
    """Return ``(row_count, error)`` for a file. Pages are decoded through a small buffer regardless of file size.

    A storage error fails the task so that Spark retries it, and is never reported as file corruption.
    """
    if size is None:
        return None, "No such file or folder"
    with storage.open_input_file(path) as file:
        tracked_file = _ErrorTrackingFile(file)
        try:
            source = pa.PythonFile(tracked_file, "r")
            parquet_file = pq.ParquetFile(
                source,
                buffer_size=_READ_BUFFER_BYTES,
                pre_buffer=False,
                page_checksum_verification=True,
            )
            return (
                parquet_file.scan_contents()
                if verify_pages
                else parquet_file.metadata.num_rows
            ), None
        except (pa.ArrowInvalid, OSError) as error:
            if tracked_file.failure:
                raise
            return None, str(error).strip()
