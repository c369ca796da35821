"""Helpers for reading corpus tables, splitting them into folds and joining annotations to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def pack_non_text_columns(docs_df: DataFrame) -> Column:
    """Pack all columns except ``text`` into the struct ``other`` to avoid name collisions with operator columns."""
    return F.struct(
        *(docs_df[f"`{name}`"] for name in docs_df.drop("text").columns)
    ).alias("other")


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, plus one byte per document."""
    return (
        docs_df.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 0
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` is ``fold``. A null ID is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def text_hash(docs_df: DataFrame) -> Column:
    """Hash ``text`` to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(docs_df["text"].cast("string"))


def join_annotations(
    docs_df: DataFrame, annotations_df: DataFrame, how: str
) -> DataFrame:
    """Join the documents to a narrow ``annotations_df`` that is unique on ``doc_id`` and ``text_hash``.

    Annotations grow with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    """
    join_condition = docs_df["doc_id"].eqNullSafe(annotations_df["doc_id"]) & (
        text_hash(docs_df) == annotations_df["text_hash"]
    )
    return docs_df.join(annotations_df.hint("shuffle_hash"), join_condition, how)
