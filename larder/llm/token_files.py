"""Write and count flat token files, which contain only token ids with a separator after each document.

Counting does not require an index. Tasks scan fixed-size blocks of the files for the separator in parallel.
A prefix scan over one summary row per block then gives each block the number of documents that ended before
it and the start offset of the document that continues into it.
"""

import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.corpus import select_id_and_text
from larder.llm.files import open_for_reading, open_for_writing
from larder.llm.tasks import Batches, map_batches, iter_text_chunks
from larder.llm.tokenizing import Vocabulary
from larder.llm.workspace import materialize_result
from larder.sources.storage import Location

_BLOCKS_PER_TASK = 16


def token_id_dtype(vocabulary: Vocabulary) -> str:
    """Return the NumPy dtype used to store this vocabulary's token ids on disk."""
    return "<u2" if vocabulary.size <= 1 << 16 else "<u4"


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, separator: int, folder: str
) -> DataFrame:
    """Tokenize each partition into a new file in ``folder`` and return each ``doc_id``'s ``path`` and ``ordinal``.

    ``separator`` must be an id that ordinary text never encodes to. A null or empty text is written as just the
    separator. Only the returned paths are valid output, since a failed task may leave an orphaned file.
    """
    target = Location(docs.sparkSession, folder)
    target.file_system.mkdirs(target.handle)
    write_partition = partial(_write, vocabulary, separator, target.uri())
    return materialize_result(
        map_batches(
            select_id_and_text(docs),
            write_partition,
            "doc_id long, path string, ordinal long",
        )
    )


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.tokens"
) -> DataFrame:
    """Recursively list the ``path`` and byte ``length`` of the files in ``folder`` that match ``pattern``."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return files.select("path", "length")


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return ``path``, ``ordinal``, ``start``, ``n_tokens`` and ``terminated`` for each document in ``files``.

    ``n_tokens`` excludes the separator, so two consecutive separators delimit an empty document. Tokens after a
    file's last separator form a document with ``terminated`` set to false. A document may span any number of
    blocks. Empty files and rows with nulls are skipped, duplicate entries are read once, and a file truncated
    in the middle of a token id raises an error.
    """
    block_bytes = block_tokens * np.dtype(dtype).itemsize
    valid_files = (
        files.select("path", F.col("length").cast("long"))
        .dropna()
        .where(F.col("length") > 0)
        .distinct()
    )
    offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))
    blocks = materialize_result(valid_files.withColumn("offset", F.explode(offsets)))
    n_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    scan_blocks = partial(_scan, separator, np.dtype(dtype), block_bytes)
    schema = "path string, offset long, ends array<long>, n_ends long, last_end long, file_tokens long"
    block_summaries = materialize_result(
        map_batches(
            blocks.repartition(n_partitions, "path", "offset"), scan_blocks, schema
        )
    )
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = block_summaries.select(
        "path",
        "offset",
        F.coalesce(F.sum("n_ends").over(preceding_blocks), F.lit(0)).alias(
            "ended_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "end_before"
        ),
    )
    start = F.coalesce(F.get("ends", F.col("nth") - 1), "end_before") + 1
    return (
        block_summaries.join(prefix_stats, ["path", "offset"])
        .select("*", F.posexplode("ends").alias("nth", "end"))
        .select(
            "path",
            (F.col("ended_before") + F.col("nth")).alias("ordinal"),
            start.alias("start"),
            (F.col("end") - start).alias("n_tokens"),
            (F.col("end") < F.col("file_tokens")).alias("terminated"),
        )
    )


def _write(
    vocabulary: Vocabulary, separator: int, folder: str, batches: Batches
) -> Batches:
    path = f"{folder}/{uuid.uuid4().hex}.tokens"
    n_written = 0
    with open_for_writing(path) as stream:
        for chunk in iter_text_chunks(batches):
            ids, _ = vocabulary.encode(chunk["text"], separator, read_special=False)
            stored_ids = ids.astype(token_id_dtype(vocabulary))
            if np.count_nonzero(stored_ids == separator) != len(chunk):
                raise ValueError(
                    f"Id {separator} cannot separate documents: texts give it, or it is out of range"
                )
            stream.write(stored_ids.tobytes())
            ordinals = np.arange(n_written, n_written := n_written + len(chunk))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "path": pa.repeat(path, len(chunk)),
                    "ordinal": ordinals,
                }
            )


def _scan(
    separator: int, dtype: np.dtype, block_bytes: int, batches: Batches
) -> Batches:
    """Yield a summary row for each block in which a document ends, either at a separator or at end of file."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        path = block["path"]
        offset = block["offset"]
        size = min(block_bytes, block["length"] - block["offset"])
        with open_for_reading(path) as file:
            content = file.read_at(size, offset)
        if len(content) < size or size % dtype.itemsize:
            raise ValueError(f"{path} is cut short")
        ids = np.frombuffer(content, dtype)
        file_tokens = block["length"] // dtype.itemsize
        ends = np.flatnonzero(ids == separator) + offset // dtype.itemsize
        if offset + size == block["length"] and ids[-1] != separator:
            ends = np.append(ends, file_tokens)
        if len(ends):
            summary = {
                "ends": [ends],
                "n_ends": [len(ends)],
                "last_end": ends[-1:],
                "file_tokens": [file_tokens],
            }
            yield pa.record_batch({"path": [path], "offset": [offset], **summary})
