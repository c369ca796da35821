"""Document scoring with a word n-gram model that is trained in Spark and memory-mapped by the workers.

The model uses interpolated modified Kneser-Ney smoothing and is trained on all input texts without pruning.
Each order takes one pass and one shuffle, whose reducers write the sorted hash arrays; only their file names
and a few totals are collected to the driver. Scoring needs no shuffle. Tokens are words with ASCII letters
lowercased, plus one end-of-text token per text.
"""

import json
import uuid
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.arrays import sum_by_key
from larder.llm.corpus import total_text_bytes, select_id_and_text
from larder.llm.files import distribute_folder
from larder.llm.hash_arrays import HashArray, ShardedHashArray
from larder.llm.kneser_ney import (
    COUNT,
    DISCOUNTED,
    NgramTable,
    Sentences,
    count_of_counts,
    finalize_counts,
    count_ngrams,
)
from larder.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Buckets,
    pack_records,
    unpack_records,
)
from larder.llm.tasks import map_text_chunks
from larder.llm.words import BYTES_PER_WORD, Words
from larder.llm.workspace import lean_jobs
from larder.scratch import create_scratch_dir
from larder.sources.storage import Location

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class WordModel:
    """A stored n-gram model. ``orders`` holds one table per n-gram order, starting with unigrams."""

    orders: tuple[NgramTable, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WordModel":
        """Load the model that a completed :func:`train_word_model` run wrote to ``folder``."""
        model_dir, orders = Location(spark, folder), []
        for entry in json.loads((model_dir / _METADATA_FILE).read_text()):
            uri = (model_dir / entry["folder"]).uri()
            distribute_folder(spark, uri)
            table = ShardedHashArray(
                uri, Buckets(entry["bits"]), dict(entry["files"]), entry["width"]
            )
            orders.append(NgramTable(table, tuple(entry["spectrum"])))
        return cls(tuple(orders))

    def describe(self) -> str:
        """Return the JSON metadata that :meth:`load` uses to locate the model files."""
        return json.dumps(
            [
                {
                    "folder": order.table.folder.rpartition("/")[2],
                    "bits": order.table.buckets.bits,
                    "files": list(order.table.files.items()),
                    "width": order.table.width,
                    "spectrum": order.spectrum,
                }
                for order in self.orders
            ]
        )


def train_word_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> WordModel:
    """Train a model on all n-grams of up to ``order`` words and write it to ``folder`` on shared storage.

    ``folder`` defaults to a session-scoped scratch directory. Null texts are treated as empty, and duplicate
    rows are counted every time they occur. A model trained on no documents contains only the unknown word, so
    it assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("A model needs at least single words")
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    model_dir = Location(spark, folder or create_scratch_dir(spark, "model"))
    if (model_dir / _METADATA_FILE).exists():
        raise FileExistsError(f"{model_dir.path} already holds a model")
    buckets = Buckets.for_records(total_text_bytes(texts) // BYTES_PER_WORD)
    orders: list[NgramTable] = []
    for length in range(order, 0, -1):
        table_dir = model_dir / f"{length}-grams-{uuid.uuid4().hex}"
        table_dir.file_system.mkdirs(table_dir.handle)
        orders.insert(
            0,
            _build_ngram_table(
                texts, length, orders[0] if orders else None, buckets, table_dir.uri()
            ),
        )
        distribute_folder(spark, table_dir.uri())
    model = WordModel(tuple(orders))
    model_dir.create_file(_METADATA_FILE, model.describe())
    return model


def score_documents(docs: DataFrame, model: WordModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each input row.

    ``score`` is the log10 probability of the whole text. ``base_score`` is the same measure under a baseline
    unigram model with add-one smoothing. A null or empty text consists of just the end-of-text token.
    """
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores = map_text_chunks(
        select_id_and_text(docs), partial(_score_batch, model), schema
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _to_sentences(chunk: pa.RecordBatch) -> Sentences:
    words = Words.of(chunk["text"], lower=True)
    return Sentences.of(words.hashes(), words.counts)


def _build_ngram_table(
    texts: DataFrame,
    length: int,
    higher_order: NgramTable | None,
    buckets: Buckets,
    folder: str,
) -> NgramTable:
    width = (COUNT if higher_order is None else DISCOUNTED) + 1

    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        keys, sums = count_ngrams(_to_sentences(chunk), length, higher_order)
        return pack_records(buckets.of(keys), keys, sums.astype(np.float32))

    def write_shard(blocks: pa.Table) -> pa.Table:
        keys, sums = sum_by_key(*unpack_records(blocks, np.float32, width))
        rows = finalize_counts(sums)
        bucket = blocks["bucket"][0].as_py()
        file_name = HashArray.of(keys << buckets.bits, rows).write(
            folder, f"{bucket:06d}"
        )
        return pa.table(
            {
                "bucket": [bucket],
                "file": [file_name],
                "spectrum": [count_of_counts(rows)],
            }
        )

    blocks = map_text_chunks(texts, count_chunk, PACKED_BLOCK_SCHEMA)
    with lean_jobs(texts.sparkSession):
        shards = buckets.reduce(
            blocks, write_shard, "bucket long, file string, spectrum array<long>"
        ).collect()
    spectra = [
        count_of_counts(np.zeros((0, width))),
        *(shard.spectrum for shard in shards),
    ]
    table = ShardedHashArray(
        folder, buckets, {shard.bucket: shard.file for shard in shards}, width
    )
    return NgramTable(table, tuple(map(sum, zip(*spectra))))


def _score_batch(model: WordModel, chunk: pa.RecordBatch) -> pa.RecordBatch:
    sentences = _to_sentences(chunk)
    ngrams = sentences.grams()
    starts = sentences.bounds[:-1]
    unigrams, *higher_orders = model.orders
    rows = unigrams.table.lookup(next(ngrams))
    counts = rows[:, COUNT].copy()
    probability = unigrams.unigram_probability(rows)
    for order in higher_orders:
        contexts = np.roll(rows, 1, axis=0)
        rows = order.table.lookup(next(ngrams))
        probability = order.probability(rows, contexts, probability)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[starts] = 0
        return np.add.reduceat(values, starts)

    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(sentences.bounds) - 1,
            "n_known": sum_per_text((counts > 0).astype(np.int64)),
            "base_score": sum_per_text(
                np.log10((counts + 1) / (unigrams.occurrences + unigrams.distinct + 1))
            ),
            "score": sum_per_text(np.log10(probability)),
        }
    )
