"""Deduplication operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import ColumnOrName
from larder.operators.sieve import split_by_key_frequency


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    in_place_by: str | None = None,
) -> DataFrame:
    """Keep the first row for each key in ``order_by`` order.

    Spark plans this pattern as a window group limit before and after the shuffle. Each task emits at most one
    row per key, so heavily duplicated keys do not cause skew. Unlike aggregating a struct of all columns,
    it also allows unused columns to be pruned from the scan.

    Wide rows are cheaper to scan three times than to shuffle. With ``in_place_by``, only potential duplicates
    are shuffled and then rebalanced by that column; all other rows stay in their partitions.
    """
    if in_place_by:
        candidate_df, unique_df = split_by_key_frequency(df, keys)
        return unique_df.unionByName(
            dedup_by_key(candidate_df, keys, order_by).hint("rebalance", in_place_by)
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .where(F.col("_position") == 1)
        .drop("_position")
    )


def dedup_exact(df: DataFrame, in_place_by: str | None = None) -> DataFrame:
    """Drop exact duplicate rows, for feeds that have no key.

    For ``in_place_by``, see :func:`dedup_by_key`.
    """
    if in_place_by:
        candidate_df, unique_df = split_by_key_frequency(df, df.columns)
        return unique_df.unionByName(
            dedup_exact(candidate_df).hint("rebalance", in_place_by)
        )
    return df.distinct()


def dedup_across_deliveries(df: DataFrame, date_col: str, file_col: str) -> DataFrame:
    """Deduplicate rows that differ only in their delivery date and source file.

    The retained row has the ``date_col`` and ``file_col`` values of the earliest delivery. Adds ``copies`` and
    ``files``, the number of times the row occurred and the number of files that contained it.
    """
    payload_cols = [name for name in df.columns if name not in (date_col, file_col)]
    per_file = df.groupBy(*payload_cols, file_col).agg(
        F.min(date_col).alias(date_col), F.count("*").alias("copies")
    )
    deduped_df = per_file.groupBy(*payload_cols).agg(
        F.min(F.struct(date_col, file_col)).alias("_first"),
        F.sum("copies").alias("copies"),
        F.count(file_col).alias("files"),
    )
    return deduped_df.select("*", "_first.*").select(*df.columns, "copies", "files")
