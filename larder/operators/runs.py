"""Sessionization and run detection (gaps and islands) over per-key time series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larder.functions.times import DAY, time_bucket


def sessionize(
    df: DataFrame, key: str, time_col: str, value_col: str, max_gap: timedelta
) -> DataFrame:
    """Group each key's rows into sessions in which consecutive rows are at most ``max_gap`` apart.

    Returns one row per session with ``key``, ``started_at``, ``ended_at`` and ``peak``, the maximum non-null
    ``value_col``. Rows in the same time bucket of width ``max_gap`` always share a session, so they are
    pre-aggregated before the shuffle and each key contributes one row per bucket regardless of its event rate.
    """
    buckets = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(
            key, time_bucket(time_col, _validate_whole_seconds(max_gap)).alias("_slot")
        )
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            F.max(value_col).alias("peak"),
        )
    )
    window = Window.partitionBy(key).orderBy("started_at")
    continues_run = F.col("started_at") <= F.lag("ended_at").over(window) + F.lit(
        max_gap
    )
    return (
        _assign_run_ids(buckets, continues_run, window)
        .groupBy(key, "_run")
        .agg(*_run_aggregates())
        .drop("_run")
    )


def find_runs_above_threshold(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    threshold: float,
    max_gap: timedelta,
) -> DataFrame:
    """Find each key's maximal runs of consecutive samples above ``threshold`` and at most ``max_gap`` apart.

    Rows with the same timestamp form one sample with their maximum value; rows with a null time or value are
    ignored. Returns one row per run with ``key``, ``started_at``, ``ended_at``, ``peak`` and ``instants`` (the
    sample count). Runs are first detected per key and day, and only those that include a day's first or last
    sample are merged in a window over the whole key.
    """
    samples = (
        df.dropna(subset=[time_col, value_col])
        .groupBy(key, F.col(time_col).alias("started_at"))
        .agg(F.max(value_col).alias("peak"))
        .withColumn("ended_at", F.col("started_at"))
        .withColumn(
            "_day",
            time_bucket("started_at", max(DAY, _validate_whole_seconds(max_gap))),
        )
    )
    is_above_threshold = F.col("peak") > threshold

    def is_within_max_gap(window: WindowSpec) -> Column:
        return F.col("started_at") <= F.lag("ended_at").over(window) + F.lit(max_gap)

    day_window = Window.partitionBy(key, "_day").orderBy("started_at")
    samples = samples.withColumns(
        {
            "_opens_day": F.lag("peak").over(day_window).isNull(),
            "_closes_day": F.lead("peak").over(day_window).isNull(),
        }
    )
    daily_runs = (
        _assign_run_ids(
            samples,
            F.lag(is_above_threshold).over(day_window) & is_within_max_gap(day_window),
            day_window,
        )
        .where(is_above_threshold)
        .groupBy(key, "_day", "_run")
        .agg(
            *_run_aggregates(),
            F.count("*").alias("instants"),
            F.max("_opens_day").alias("_opens_day"),
            F.max("_closes_day").alias("_closes_day"),
        )
        .withColumn(
            "_inner_day",
            F.when(~F.col("_opens_day") & ~F.col("_closes_day"), F.col("_day")),
        )
    )

    boundary_window = Window.partitionBy(key, "_inner_day").orderBy("started_at")
    continues_run = (
        F.col("_opens_day")
        & F.lag("_closes_day").over(boundary_window)
        & is_within_max_gap(boundary_window)
    )
    return (
        _assign_run_ids(daily_runs, continues_run, boundary_window)
        .groupBy(key, "_inner_day", "_run")
        .agg(*_run_aggregates(), F.sum("instants").alias("instants"))
        .drop("_inner_day", "_run")
    )


def _assign_run_ids(
    df: DataFrame, continues_run: Column, window: WindowSpec
) -> DataFrame:
    """Add a ``_run`` ID that increments at each row that does not continue the previous row's run."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged_df = df.withColumn("_starts_run", ~F.coalesce(continues_run, F.lit(False)))
    return flagged_df.withColumn(
        "_run", F.count_if("_starts_run").over(cumulative_window)
    )


def _run_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max("peak").alias("peak"),
    ]


def _validate_whole_seconds(max_gap: timedelta) -> timedelta:
    if max_gap <= timedelta(0) or max_gap.microseconds:
        raise ValueError(
            f"The pause must be a positive number of whole seconds, not {max_gap}"
        )
    return max_gap
