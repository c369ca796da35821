"""Packing of tokenized documents into fixed-length sequences, with few splits and little padding.

A document is split only if it is longer than a sequence. Spark counts the pieces by length, the cutting-stock
solver turns that histogram into patterns, and each piece is assigned to a pattern slot by its rank among the
pieces of its length. Token ids are stored as little-endian unsigned 32-bit integers in binary columns.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.arrays import expand_ranges, to_binary
from larder.llm.corpus import select_id_and_text
from larder.llm.cutting_stock import Pattern, solve_cutting_stock
from larder.llm.numbering import add_group_index
from larder.llm.tasks import map_text_chunks
from larder.llm.tokenizing import Vocabulary
from larder.llm.workspace import materialize_result

# Lengths are rounded up into this many size classes. This keeps the linear program small, at an average cost
# of half a class width of padding per piece.
LENGTH_CLASSES = 128


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, sequence_length: int, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``sequence_length`` tokens.

    Returns one row per piece with ``doc_id``, ``start`` (its token offset in the document), ``length``, ``ids``
    and ``doc_tokens``. ``end_id`` is appended to every document, so a null or empty text yields a single
    one-token piece. Duplicate rows yield duplicate pieces.
    """
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_text_chunks(
        select_id_and_text(docs),
        partial(_tokenize_and_split, vocabulary, sequence_length, end_id),
        schema,
    )


def assign_pieces_to_sequences(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset`` in that sequence, both zero-based and contiguous.

    The assignment is deterministic and depends only on ``doc_id``, ``start`` and ``length``; pieces that tie on
    all three may swap positions. Other columns, such as the token ids, are shuffled once. Empty input returns
    no rows.
    """
    columns = (
        pieces[f"`{name}`"] for name in pieces.drop("sequence_id", "offset").columns
    )
    materialized = materialize_result(
        pieces.select(
            F.struct(*columns).alias("row"),
            F.monotonically_increasing_id().alias("piece"),
        )
    )
    class_width = -(-sequence_length // LENGTH_CLASSES)
    capacity = sequence_length // class_width
    length = F.col("row.length")
    size_class = F.when(
        length.between(1, sequence_length),
        F.least(F.ceil(length / class_width), F.lit(capacity)),
    )
    piece_sizes = materialized.select(
        "piece", "row.doc_id", "row.start", length, size_class.alias("size")
    )
    demand = dict(piece_sizes.groupBy("size").count().collect())
    if None in demand:
        raise ValueError(f"Every piece must have from 1 to {sequence_length} tokens")
    slots = _build_pattern_slots(
        pieces.sparkSession, solve_cutting_stock(demand, capacity)
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    offset_window = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("size"), "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assignments = (
        add_group_index(piece_sizes, "rank", "size", ["doc_id", "start", "length"])
        .join(F.broadcast(slots), "size")
        .where((relative_rank >= 0) & (relative_rank < F.col("ranks")))
        .withColumn(
            "sequence_id", F.col("first_sequence") + relative_rank % F.col("sequences")
        )
        .select(
            "piece",
            "sequence_id",
            (F.sum("length").over(offset_window) - F.col("length")).alias("offset"),
        )
    )
    return materialized.join(
        materialize_result(assignments).hint("shuffle_hash"), "piece"
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(
    assigned_pieces: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, padded ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = pad_id.to_bytes(4, "little")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(concatenated_ids, len(padding) * sequence_length, F.lit(padding)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _tokenize_and_split(
    vocabulary: Vocabulary, sequence_length: int, end_id: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    ids, bounds = vocabulary.encode(chunk["text"], end_id)
    token_counts = np.diff(bounds)
    piece_counts = -(-token_counts // sequence_length)
    doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
    starts = expand_ranges(np.zeros_like(piece_counts), piece_counts) * sequence_length
    piece_bounds = np.append(bounds[doc_indices] + starts, len(ids))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(piece_bounds),
            "ids": to_binary(ids.astype("<u4", copy=False), piece_bounds),
            "doc_tokens": token_counts[doc_indices],
        }
    )


def _build_pattern_slots(
    spark: SparkSession, patterns: dict[Pattern, int]
) -> DataFrame:
    """Return the rank range assigned to each pattern for each size. The number of sizes bounds the row count."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, n_sequences in patterns.items():
        for size, count in Counter(pattern).items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    count * n_sequences,
                    next_sequence_id,
                    n_sequences,
                )
            )
            next_rank[size] += count * n_sequences
        next_sequence_id += n_sequences
    columns = ["size", "first_rank", "ranks", "first_sequence", "sequences"]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )
