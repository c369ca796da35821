"""Helpers for creating, unioning, joining and estimating the size of DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.columns import ColumnOrName


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer can recognise as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_df_from_values(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a DataFrame with one row per value, for reports that must also list names with no data."""
    return spark.tvf.explode(F.lit(list(values))).toDF(column)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`union_by_name`, but prepend ``label_col`` with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys, treating nulls as equal.

    The keys are packed into a struct, which forces a new shuffle even if one side was just aggregated by them.
    This matters for hot keys: Spark only splits a skewed partition if both sides come directly from a shuffle.
    """

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_group", F.struct(*keys)).drop(*keys)

    return (
        pack_keys(left)
        .join(pack_keys(right), "_group", how)
        .select("_group.*", "*")
        .drop("_group")
    )


def collect_distinct_dates(df: DataFrame, date_col: ColumnOrName) -> set[date | None]:
    """Collect a column's distinct dates. The result size is bounded by the date range, not the row count."""
    return {row[0] for row in df.select(date_col).distinct().collect()}


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of ``frame`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
