"""Data profiling for raw feeds. Row counts include duplicates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.amounts import percent
from larder.functions.times import (
    business_date,
    correct_clock_skew,
    to_calendar_date,
    parse_time,
)
from larder.operators.frames import (
    create_df_from_values,
    union_by_name,
    union_with_label,
)
from larder.sources import schemas
from larder.sources.raw import RawData


def schema_drift_profile(df: DataFrame, date_col: str, drift_date: date) -> DataFrame:
    """Count the rows that arrived before a known schema change, and those that arrived on or after it."""
    return df.groupBy((F.col(date_col) < drift_date).alias("pre_drift")).agg(
        F.count("*").alias("rows")
    )


def duplicate_profile(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with the count and percentage of duplicates, excluding each key's first occurrence."""
    total_rows = F.coalesce(F.sum("count"), F.lit(0))
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            total_rows.alias("total_rows"),
            (total_rows - F.count("*")).alias("duplicate_rows"),
        )
        .withColumn("duplicate_pct", percent("duplicate_rows", "total_rows", 2))
    )


def entity_daily_volume(
    df: DataFrame,
    entity_col: str,
    entity_id: str,
    date_col: str,
    start: date,
    end: date,
) -> DataFrame:
    """Return daily row counts for one entity and for the whole feed, omitting days when the entity has no rows."""
    return (
        df.where(F.col(date_col).between(start, end))
        .groupBy(date_col)
        .agg(
            F.count_if(F.col(entity_col) == entity_id).alias("readings"),
            F.count("*").alias("feed_readings"),
        )
        .where(F.col("readings") > 0)
    )


def null_rate_by_group(df: DataFrame, column: str, by: str) -> DataFrame:
    """Return the null rate of ``column`` for each group."""
    return (
        df.groupBy(by)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(column).isNull()).alias("null_rows"),
        )
        .withColumn("pct_null", percent("null_rows", "rows", 1))
    )


def lookup_coverage(master_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return one row with master and lookup key counts, and the number of master keys missing from the lookup."""
    all_keys_df = union_with_label(
        "found_in", {"master": master_df.select(key), "lookup": lookup_df.select(key)}
    )
    key_stats_df = all_keys_df.groupBy(key).agg(
        F.bool_or(F.col("found_in") == "master").alias("in_master"),
        F.count_if(F.col("found_in") == "lookup").alias("listed"),
    )
    return key_stats_df.agg(
        F.count_if("in_master").alias("master_keys"),
        F.coalesce(F.sum("listed"), F.lit(0)).alias("lookup_rows"),
        F.count_if(F.col("listed") > 0).alias("lookup_keys"),
        F.count_if(F.col("listed") == 0).alias("missing_keys"),
    )


def profile_column_lifetimes(df: DataFrame, date_col: str) -> DataFrame:
    """Return the date range in which each column was populated, and whether it started late or stopped early.

    This pinpoints the date of an undocumented schema change. All columns are counted in a single pass.
    """
    columns = [name for name in df.columns if name != date_col]
    daily_counts_df = df.groupBy(date_col).agg(
        F.count("*").alias("_rows"), *(F.count(name).alias(name) for name in columns)
    )
    populated_day = F.when(F.col("filled") > 0, F.col(date_col))
    zero_counts_df = create_df_from_values(
        df.sparkSession, "column_name", columns
    ).withColumns({"_rows": F.lit(0), "filled": F.lit(0)})
    return (
        union_by_name(
            [
                daily_counts_df.unpivot(
                    [date_col, "_rows"], columns, "column_name", "filled"
                ),
                zero_counts_df,
            ]
        )
        .groupBy("column_name")
        .agg(
            F.sum("filled").alias("filled_rows"),
            F.sum(F.col("_rows") - F.col("filled")).alias("null_rows"),
            F.min(populated_day).alias("first_day"),
            F.max(populated_day).alias("last_day"),
            F.count(populated_day).alias("filled_days"),
            F.coalesce(F.min(populated_day) > F.min(date_col), F.lit(False)).alias(
                "appeared"
            ),
            F.coalesce(F.max(populated_day) < F.max(date_col), F.lit(False)).alias(
                "vanished"
            ),
        )
    )


def profile_arrival_lag(raw: RawData) -> DataFrame:
    """Count rows per feed and arrival lag in days, with the cumulative percentage that arrived within that lag."""
    event_days = {
        schemas.POS: business_date(parse_time("event_ts")),
        schemas.TELEMETRY: to_calendar_date(
            correct_clock_skew(parse_time("reading_ts"), "firmware_version")
        ),
        schemas.SCANS: to_calendar_date(parse_time("event_ts")),
        **dict.fromkeys(schemas.CHANGE_LOGS, to_calendar_date(parse_time("__op_ts"))),
    }
    lags_by_feed = {
        feed: raw.read(feed).select(
            F.datediff(schemas.PARTITION_COLUMNS[feed], event_day).alias("lag_days")
        )
        for feed, event_day in event_days.items()
    }
    known_lag_count = F.sum(F.when(F.col("lag_days").isNotNull(), F.col("row_count")))
    feed_window = Window.partitionBy("feed")
    cumulative_count = known_lag_count.over(
        feed_window.orderBy(F.asc_nulls_first("lag_days"))
    )
    return (
        union_with_label("feed", lags_by_feed)
        .groupBy("feed", "lag_days")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "arrived_pct", percent(cumulative_count, known_lag_count.over(feed_window))
        )
    )
