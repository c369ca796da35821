"""Reconcile stored files against the ingestion manifest. ``files_df`` comes from ``validate_files``.

The manifest has one row per load, so a partition's expected row count is the sum of its loads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import mapped
from larder.functions.times import parse_date
from larder.operators.frames import create_df_from_values, union_by_name
from larder.sources.schemas import PARTITION_COLUMNS, EVENT_FEEDS


def reconcile_feed_totals(
    files_df: DataFrame, manifest_df: DataFrame, feeds: Sequence[str] = EVENT_FEEDS
) -> DataFrame:
    """Compare expected and readable row counts per feed. A feed is 'OK' if they match and all files are readable."""
    feeds_df = create_df_from_values(files_df.sparkSession, "feed", feeds)
    expected, actual = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("listed_rows", "row_count")
    )
    return (
        union_by_name(
            [
                feeds_df,
                files_df,
                manifest_df.select("feed", F.col("row_count").alias("listed_rows")),
            ]
        )
        .where(F.col("feed").isin(*feeds))
        .groupBy("feed")
        .agg(
            expected.alias("expected_rows"),
            actual.alias("actual_rows"),
            (actual - expected).alias("difference"),
            F.count("error").alias("unreadable_files"),
            F.when((actual == expected) & (F.count("error") == 0), "OK")
            .otherwise("FAIL")
            .alias("status"),
        )
    )


def reconcile_partitions(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Classify each stored or expected partition as 'UNREADABLE', 'MISSING', 'UNEXPECTED', 'MISMATCH' or 'OK'."""
    partition_keys = ["feed", "partition_dir"]
    expected_df = manifest_df.groupBy(*partition_keys).agg(
        F.sum("row_count").alias("expected_rows")
    )
    actual_df = (
        files_df.where(F.col("partition_dir").isNotNull())
        .groupBy(*partition_keys)
        .agg(
            F.sum("row_count").alias("stored_rows"),
            F.min(F.concat("path", F.lit(": "), "error")).alias("error_text"),
        )
    )
    is_readable = F.col("error_text").isNull()
    status = (
        F.when(~is_readable, "UNREADABLE")
        .when(F.col("stored_rows").isNull(), "MISSING")
        .when(F.col("expected_rows").isNull(), "UNEXPECTED")
        .when(F.col("stored_rows") != F.col("expected_rows"), "MISMATCH")
        .otherwise("OK")
    )
    return expected_df.join(actual_df, partition_keys, "full").select(
        *partition_keys,
        "expected_rows",
        F.when(is_readable, F.coalesce("stored_rows", F.lit(0))).alias("actual_rows"),
        status.alias("status"),
        "error_text",
    )


def get_expected_daily_counts(manifest_df: DataFrame) -> DataFrame:
    """Return ``expected_rows`` per ``feed`` and ``day``, ignoring loads outside an event feed's daily partitions."""
    prefix = mapped(
        "feed", {feed: f"{PARTITION_COLUMNS[feed]}=" for feed in EVENT_FEEDS}
    )
    return (
        manifest_df.withColumn("day", parse_partition_date())
        .where(F.col("partition_dir") == F.concat(prefix, F.col("day").cast("string")))
        .groupBy("feed", "day")
        .agg(F.sum("row_count").alias("expected_rows"))
    )


def parse_partition_date() -> Column:
    """Parse the date from a ``partition_dir`` value such as ``dt=2025-07-14``."""
    return parse_date(F.substring_index("partition_dir", "=", -1))
