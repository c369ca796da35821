"""Pipeline from raw documents to packed training sequences: four cleaning stages, then packing.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Cleaning stages preserve the input columns. A document with null or empty text passes every cleaning stage
and is packed as a single EOS token. Duplicate rows are reduced to one, and empty input yields empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.llm.corpus import read_table
from larder.llm.decontamination import drop_contaminated
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.packing import split_into_pieces, assign_pieces_to_sequences
from larder.llm.substrings import deduplicate_substrings
from larder.llm.tokenizing import Vocabulary
from larder.llm.toxicity import drop_toxic
from larder.llm.toxicity_training import train_toxicity_model
from larder.llm.workspace import Workspace, materialize_result

SEQUENCE_LENGTH = 1024


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(
        docs,
        train_toxicity_model(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all duplicated passages of 35 or more words, and drop documents that become empty as a result."""
    return deduplicate_substrings(docs, window=35)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, ``sequence_id`` and ``offset``."""
    return assign_pieces_to_sequences(
        split_into_pieces(docs, Vocabulary.load(spark), SEQUENCE_LENGTH),
        SEQUENCE_LENGTH,
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", filter_toxicity),
    ("near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))
