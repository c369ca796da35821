"""Helpers for running vectorized code in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.llm.arrays import offsets_of, find_run_boundaries
from larder.scratch import create_scratch_dir
from larder.sources.storage import Location

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays use roughly 20 times as much memory as the input text.
CHUNK_BYTES = 3 << 20

_shipped_contexts: "WeakSet[SparkContext]" = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the session's Python workers so they can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, create_scratch_dir(spark, "code")) / "larder-tasks.zip"
    stream = target.file_system.create(target.handle, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(target.uri())
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of consecutive rows with about ``chunk_bytes`` of ``text``. Texts are never split."""
    return map_batches(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly so that no chunk exceeds ``chunk_bytes`` of ``text`` by more than its last row."""
    for batch in batches:
        offsets = offsets_of(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        )
        n_chunks = -(-offsets[-1] // chunk_bytes)
        bounds = find_run_boundaries(offsets[:-1] * n_chunks // max(offsets[-1], 1))
        for start, stop in zip(bounds, bounds[1:]):
            yield batch.slice(start, stop - start)
