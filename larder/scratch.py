"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from larder.sources.storage import Location, TemporaryFolder

SCRATCH_ROOT_CONFIG_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        scratch_root := spark.conf.get(SCRATCH_ROOT_CONFIG_KEY, None)
        or sc.getCheckpointDir()
    ):
        return scratch_root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SCRATCH_ROOT_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is removed when the application ends."""
    return _create_temp_dir(spark, purpose).location.path


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to scratch storage as Parquet and read it back. The files last until the application ends.

    This truncates lineage like a checkpoint, but also allows column pruning on later reads and gives the
    optimizer accurate size statistics.
    """
    return _write_and_read_back(_create_temp_dir(frame.sparkSession, "frame"), frame)


@contextmanager
def saved_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit so that long-running streams do not accumulate them."""
    temp_dir = _create_temp_dir(frame.sparkSession, "frame")
    try:
        yield _write_and_read_back(temp_dir, frame)
    finally:
        temp_dir.remove()


def _create_temp_dir(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(
        Location(spark, get_scratch_root(spark)), f"larder-{purpose}"
    )


def _write_and_read_back(temp_dir: TemporaryFolder, frame: DataFrame) -> DataFrame:
    path = (temp_dir.location / "rows").path
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
