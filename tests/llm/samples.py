"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_SCHEMA = pa.schema({"doc_id": "int64", "text": "string"})

EDGE_CASE_DOCUMENTS: list[Document] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (-4, "Ünï CODE 🙂 \x00 Ab aB"),
    (-5, "x" * 5000),
    (-6, "a repeated row"),
    (-6, "a repeated row"),
    (None, "a row without an id"),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace; ``lower`` lowercases ASCII letters only."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def random_words(seed: int, length: int, vocabulary: int = 1_000_000) -> list[str]:
    """Generate ``length`` random words from a vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def make_corpus(spark: SparkSession, documents: list[Document]) -> DataFrame:
    """Create a DataFrame of the documents with at most two partitions."""
    arrow_table = pa.table(
        [[row[column] for row in documents] for column in (0, 1)], schema=_SCHEMA
    )
    return spark.createDataFrame(arrow_table).coalesce(2)
