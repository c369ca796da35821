"""Substring deduplication using prefix doubling (Karp, Miller and Rosenberg 1972).

Short word windows are hashed, and a shuffle finds the hashes that occur more than once. A window of twice the
length can only be repeated if all of its subwindows are, so only those are extended, and each new hash is derived
from the hashes of the two halves. Only the first level reads the text, and each level is smaller than the last.

Windows are addressed by their position in a block, a few megabytes of consecutive documents. Two extended
windows are considered equal if their 64-bit hashes and their independently hashed buckets both match. The bucket
count grows with the corpus, so the false positive rate stays near 2**-44 per window at any scale.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import (
    combine,
    from_binary,
    expand_ranges,
    to_binary,
    rolling_hashes,
)
from larder.llm.corpus import (
    join_annotations,
    pack_non_text_columns,
    total_text_bytes,
    text_hash,
    select_id_and_text,
)
from larder.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Buckets,
    decode_positions,
    encode_positions,
    pack_for_matching,
    find_duplicate_records,
)
from larder.llm.tasks import Batches, map_batches, map_text_chunks, iter_text_chunks
from larder.llm.words import BYTES_PER_WORD, Words
from larder.llm.workspace import Workspace, materialize_result
from larder.operators.frames import union_by_name

# Much shorter windows repeat by chance so often that their level would prune few candidates.
MIN_WINDOW_LENGTH = 8

_WINDOWS_SCHEMA = "count long, keys binary, values binary"
_BLOCK_SCHEMA = "block long, documents array<struct<doc_id: long, text_hash: long, first_word: long>>"
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class RepeatLevel:
    """The repeated ``windows`` of a given ``length``, with a ``directory`` indexing the documents in each block."""

    length: int
    windows: DataFrame
    directory: DataFrame

    def spans(self) -> DataFrame:
        """Return the word ``spans`` covered by repeated windows, per affected ``doc_id`` and ``text_hash``."""
        length = self.length

        def compute_block_spans(windows: pa.Table, directory: pa.Table) -> pa.Table:
            return _compute_covered_spans(windows, directory, length)

        blocks = (
            self.windows.select("block", "values")
            .groupBy("block")
            .cogroup(self.directory.groupBy("block"))
        )
        spans = blocks.applyInArrow(
            compute_block_spans, f"doc_id long, text_hash long, spans {_SPANS_TYPE}"
        )
        return spans.dropDuplicates(["doc_id", "text_hash"])


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    All occurrences are removed, and matching is done on the original input. Returns one row per input row:
    ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``, ``n_removed``, the removed
    ``spans`` as word indices, and ``other``, a struct of the row's non-text columns.

    Texts that are null, empty or shorter than the window are returned unchanged. Duplicate rows match each
    other, so they lose all their words if they are at least one window long. Empty input gives empty output.
    """
    with Workspace() as workspace:
        for level in iter_repeat_levels(docs, window, workspace):
            if level.length == window:
                break
        repeated_spans = materialize_result(level.spans())
    annotated = join_annotations(docs, repeated_spans, "left").select(
        docs["doc_id"].cast("long"),
        docs["text"].cast("string"),
        repeated_spans["spans"],
        pack_non_text_columns(docs),
    )
    annotated = annotated.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return map_text_chunks(
        annotated,
        _remove_spans,
        annotated.withColumn("n_words", F.col("doc_id")).schema,
    ).select(
        "doc_id", "text", "n_words", n_removed.alias("n_removed"), "spans", "other"
    )


def deduplicate_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Apply :func:`remove_repeated_spans`, keeping the input columns and dropping documents that lose every word.

    If an ``n_chars`` column is present, it is recomputed for the rows that had words removed.
    """
    is_unchanged = F.col("n_removed") == 0
    columns = {name: F.col("other")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(length)
    remaining = remove_repeated_spans(docs, window).where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def find_longest_repeats(
    docs: DataFrame, min_length: int = MIN_WINDOW_LENGTH
) -> DataFrame:
    """Return the longest repeat ``length`` per ``doc_id``, rounded down to ``min_length`` times a power of two.

    Documents with no repeat of at least ``min_length`` words are omitted. Use this to profile the repeated
    passages in a corpus and choose a deduplication window.
    """
    with Workspace() as workspace:
        repeat_lengths = union_by_name(
            level.spans().select("doc_id", F.lit(level.length).alias("length"))
            for level in iter_repeat_levels(docs, min_length, workspace)
        )
        longest = repeat_lengths.groupBy("doc_id").agg(F.max("length").alias("length"))
        return materialize_result(longest.where(F.col("length") >= min_length))


def iter_repeat_levels(
    docs: DataFrame, target_length: int, workspace: Workspace
) -> Iterator[RepeatLevel]:
    """Yield levels of increasing window length, passing through ``target_length``, up to the first empty level."""
    lengths = iter_window_lengths(target_length)
    length = next(lengths)
    texts = select_id_and_text(docs)
    buckets = Buckets.for_records(total_text_bytes(texts) // BYTES_PER_WORD)
    # Sort so that a retried task builds the same blocks regardless of input row order.
    sorted_texts = texts.withColumn("text_hash", text_hash(texts)).sortWithinPartitions(
        "doc_id", "text_hash"
    )
    packed = map_batches(
        sorted_texts,
        partial(_pack_initial_windows, length, buckets),
        f"{PACKED_BLOCK_SCHEMA}, {_BLOCK_SCHEMA}",
    )
    first_level = workspace.save(
        buckets.reduce(
            packed, _filter_repeated_windows, f"{_WINDOWS_SCHEMA}, {_BLOCK_SCHEMA}"
        )
    )
    directory = workspace.save(
        first_level.where(F.col("documents").isNotNull()).select("block", "documents")
    )
    windows = first_level.where(F.col("documents").isNull()).drop("documents")
    for next_length in lengths:
        yield RepeatLevel(length, windows, directory)
        n_repeated = windows.agg(F.sum("count")).first()[0]
        if not n_repeated:
            return
        windows = workspace.save(
            _extend_windows(
                windows, next_length - length, Buckets.for_records(n_repeated)
            )
        )
        length = next_length


def iter_window_lengths(target_length: int) -> Iterator[int]:
    """Yield doubling window lengths that include ``target_length``. The halves of an odd length overlap by a word."""
    if target_length < 1:
        raise ValueError("A window needs at least one word")
    descending_lengths = [target_length]
    while (half := (descending_lengths[-1] + 1) // 2) >= MIN_WINDOW_LENGTH:
        descending_lengths.append(half)
    yield from reversed(descending_lengths)
    while True:
        target_length *= 2
        yield target_length


def _pack_initial_windows(length: int, buckets: Buckets, batches: Batches) -> Batches:
    """Hash and pack all windows. Each block's directory is emitted with them so both come from the same pass."""
    for block_id, chunk in enumerate(
        iter_text_chunks(batches), start=TaskContext.get().partitionId() << 32
    ):
        words = Words.of(chunk["text"])
        window_counts = np.maximum(words.counts - length + 1, 0)
        hashes = rolling_hashes(words.hashes(), length)[
            expand_ranges(words.bounds[:-1], window_counts)
        ]
        # Leave an unused position after each document so windows cannot extend across document boundaries.
        doc_starts = words.bounds[:-1] + np.arange(len(chunk))
        packed = pa.table(
            pack_for_matching(
                buckets, hashes, hashes, expand_ranges(doc_starts, window_counts)
            )
        )
        documents = chunk.select(["doc_id", "text_hash"]).append_column(
            "first_word", pa.array(doc_starts)
        )
        directory = pa.table(
            {
                "bucket": buckets.of(chunk["text_hash"][:1].to_numpy().view(np.uint64)),
                "documents": pa.ListArray.from_arrays(
                    [0, len(chunk)], documents.to_struct_array()
                ),
            }
        )
        rows = pa.concat_tables([packed, directory], promote_options="default")
        yield from rows.add_column(
            3, "block", pa.repeat(block_id, len(rows))
        ).to_batches()


def _filter_repeated_windows(parcels: pa.Table) -> pa.Table:
    hashes, positions, bounds = find_duplicate_records(parcels)
    repeated = {
        "count": np.diff(bounds),
        "keys": to_binary(hashes, bounds),
        "values": encode_positions(positions, bounds),
    }
    rows = pa.table(
        repeated
        | {
            name: parcels[name]
            for name in ("block", "documents")
            if name in parcels.column_names
        }
    )
    return rows.filter((np.diff(bounds) > 0) | parcels["keys"].is_null().to_numpy())


def _extend_windows(
    windows: DataFrame, extra_words: int, buckets: Buckets
) -> DataFrame:
    """Return the repeated windows that are ``extra_words`` words longer than ``windows``."""

    def extend_block(block: pa.Table) -> pa.Table:
        positions = decode_positions(block["values"])
        order = np.argsort(positions)
        positions = positions[order]
        hashes = from_binary(block["keys"], np.uint64)[0][order]
        extendable = np.flatnonzero(
            positions[extra_words:] - positions[:-extra_words] == extra_words
        )
        head = hashes[extendable]
        tail = hashes[extendable + extra_words]
        packed = pack_for_matching(
            buckets, combine(~tail, head), combine(head, tail), positions[extendable]
        )
        return pa.table(packed).append_column(
            "block", pa.repeat(block["block"][0], len(packed))
        )

    candidates = windows.groupBy("block").applyInArrow(
        extend_block, f"{PACKED_BLOCK_SCHEMA}, block long"
    )
    return buckets.reduce(
        candidates, _filter_repeated_windows, f"{_WINDOWS_SCHEMA}, block long"
    )


def _compute_covered_spans(
    windows: pa.Table, directory: pa.Table, length: int
) -> pa.Table:
    doc_ids, text_hashes, doc_starts = (
        directory["documents"].combine_chunks().flatten().flatten()
    )
    doc_starts = doc_starts.to_numpy()
    positions = np.sort(decode_positions(windows["values"]))
    doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) > length) | (np.diff(doc_indices) > 0)
    word_offsets = positions - doc_starts[doc_indices]
    spans = pa.StructArray.from_arrays(
        [word_offsets[is_boundary[:-1]], word_offsets[is_boundary[1:]] + length],
        ["start", "stop"],
    )
    matched_docs, span_offsets = np.unique(
        doc_indices[is_boundary[:-1]], return_index=True
    )
    spans_per_doc = pa.ListArray.from_arrays(np.append(span_offsets, len(spans)), spans)
    return pa.table(
        {
            "doc_id": doc_ids.take(matched_docs),
            "text_hash": text_hashes.take(matched_docs),
            "spans": spans_per_doc,
        }
    )


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Remove each span and its trailing whitespace. A span that ends the text also loses its leading whitespace."""
    words = Words.of(chunk["text"])
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    for row, spans in enumerate(chunk["spans"].to_pylist()):
        if not spans:
            continue
        word_slice = slice(words.bounds[row], words.bounds[row + 1])
        starts = words.starts[word_slice] - words.text_bounds[row]
        ends = words.ends[word_slice] - words.text_bounds[row]
        cut_points = [0]
        for span in spans:
            if span["stop"] < len(starts):
                cut_points += [starts[span["start"]], starts[span["stop"]]]
            else:
                cut_points += [
                    ends[span["start"] - 1] if span["start"] else 0,
                    len(texts[row]),
                ]
        texts[row] = b"".join(
            texts[row][start:stop]
            for start, stop in zip(cut_points[::2], [*cut_points[1::2], None])
        )
    remaining = pa.array(texts, pa.binary()).cast(pa.string())
    return chunk.set_column(1, "text", remaining).append_column(
        "n_words", pa.array(words.counts)
    )
