"""Repartitioning for day-partitioned writes. Most feeds are already clustered by arrival day and need no shuffle."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import apply_settings

# Each write task sorts its rows by day, and in memory they take up to 40x their size on disk.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
}
_MAX_ROWS_PER_TASK = 1_250_000
_MAX_TASK_SKEW_FACTOR = 2
_MAX_FILES_PER_DAY = 3

# Executors recompile generated code for every session, so cache one child session per parent.
_session_cache: "WeakKeyDictionary[SparkSession, SparkSession]" = WeakKeyDictionary()


def get_small_partition_session(spark: SparkSession) -> SparkSession:
    """Return a session whose scan partitions are small enough to sort in memory."""
    if all(
        spark.conf.get(key) == value for key, value in _SMALL_PARTITION_SETTINGS.items()
    ):
        return spark
    child_session = _session_cache.get(spark) or _session_cache.setdefault(
        spark, spark.newSession()
    )
    return apply_settings(
        child_session, {**spark.conf.getAll, **_SMALL_PARTITION_SETTINGS}
    )


def is_clustered_by_day(df: DataFrame, day_column: str) -> bool:
    """Return whether writing ``df`` by ``day_column`` without a shuffle produces few files and no skewed tasks.

    Large tasks are acceptable if the rows are evenly distributed across cores: at worst their sort spills each row
    to disk once, which a shuffle always does.
    """
    counts_df = (
        df.select(F.spark_partition_id().alias("task"), day_column)
        .groupBy("task", day_column)
        .count()
    )
    tasks_df = counts_df.groupBy("task").agg(
        F.sum("count").alias("rows"), F.collect_list(F.struct(day_column)).alias("days")
    )
    files_df = tasks_df.select(
        "task", "rows", F.posexplode("days").alias("place", "day")
    )
    has_few_files = F.count("*") <= _MAX_FILES_PER_DAY * (
        F.size(F.collect_set("day")) + F.size(F.collect_set("task"))
    )
    rows_per_core = (
        F.sum(F.when(F.col("place") == 0, F.col("rows")))
        / df.sparkSession.sparkContext.defaultParallelism
    )
    is_balanced = F.max("rows") <= F.greatest(
        F.lit(_MAX_ROWS_PER_TASK), _MAX_TASK_SKEW_FACTOR * rows_per_core
    )
    return bool(files_df.agg(has_few_files & is_balanced).first()[0])


def repartition_by_day(
    df: DataFrame, day_column: str, arrival_column: str | None = None
) -> DataFrame:
    """Repartition by ``day_column`` so that small days produce few files and large days are split across tasks.

    If ``df`` is already clustered by ``arrival_column``, rows that arrived within a day of ``day_column`` are
    not shuffled.
    """
    if arrival_column is None:
        return df.hint("rebalance", day_column)
    if arrival_column == day_column:
        return df
    is_on_time = F.coalesce(
        F.abs(F.datediff(day_column, arrival_column)) <= 1, F.lit(False)
    )
    return df.where(is_on_time).union(
        repartition_by_day(df.where(~is_on_time), day_column)
    )
