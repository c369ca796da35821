"""Helpers for tasks that write, scan or memory-map raw binary files in shared storage."""

from pathlib import Path
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

_LOCAL_FILE_SCHEME = "file:"


def open_for_writing(uri: str) -> pa.NativeFile:
    """Open an output stream to the file at ``uri``."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None)


def open_for_reading(uri: str) -> pa.NativeFile:
    """Open the file at ``uri`` for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def distribute_folder(spark: SparkSession, folder: str) -> None:
    """Have Spark download ``folder`` once per executor for :func:`memory_map`, unless it is mounted locally."""
    if not folder.startswith(_LOCAL_FILE_SCHEME):
        spark.sparkContext.addFile(folder, recursive=True)


def memory_map(folder: str, name: str) -> pa.Buffer:
    """Memory-map a file, so its bytes are paged in on demand and shared by all workers on a host."""
    local_dir = (
        _resolve_filesystem(folder)[1]
        if folder.startswith(_LOCAL_FILE_SCHEME)
        else SparkFiles.get(Path(urlsplit(folder).path).name)
    )
    with pa.memory_map(f"{local_dir}/{name}") as mapped_file:
        return mapped_file.read_buffer()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for ``uri``. Hadoop paths are unescaped, but Arrow expects percent-encoding."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
