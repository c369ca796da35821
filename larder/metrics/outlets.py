"""Metrics on outlet changes over time. ``outlets`` is the SCD Type 2 outlet history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.times import to_calendar_date
from larder.metrics.periods import timestamp_in_range
from larder.operators.timeline import with_lag


def channel_reclassification_history(
    outlets: DataFrame, start: date, end: date, whole_end_day: bool = False
) -> DataFrame:
    """Return one row per change of an outlet from one non-null channel to another.

    The lag is computed over the full history before filtering to the period; otherwise the period's
    first change would have no previous version to compare with.
    """
    lagged_df = with_lag(
        outlets,
        "channel_before",
        "channel",
        ["outlet_code"],
        "valid_from",
        "version_seq",
    )
    return (
        lagged_df.where(F.col("channel_before") != F.col("channel"))
        .where(timestamp_in_range("valid_from", start, end, whole_end_day))
        .select(
            "outlet_code",
            "channel_before",
            F.col("channel").alias("channel_after"),
            F.col("valid_from").alias("changed_at"),
            "is_current",
        )
    )


def outlet_monthly_snapshots(
    outlets: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute the outlet count and total credit limit per channel as of midnight at the start of each month.

    Each version is exploded into only the month starts in its validity interval, which avoids a calendar join.
    """
    start_month = first_month.replace(day=1)
    max_index = (
        (last_month.year - start_month.year) * 12 + last_month.month - start_month.month
    )

    def last_snapshot_index_before(timestamp_col: str) -> Column:
        day = to_calendar_date(F.col(timestamp_col) - F.lit(timedelta.resolution))
        return (F.year(day) - start_month.year) * 12 + F.month(day) - start_month.month

    first_index = F.greatest(last_snapshot_index_before("valid_from") + 1, F.lit(0))
    last_index = F.least(last_snapshot_index_before("valid_to"), F.lit(max_index))
    snapshot_indices = F.when(
        first_index <= last_index, F.sequence(first_index, last_index)
    )
    return (
        outlets.withColumn("snapshot", F.explode(snapshot_indices))
        .groupBy(
            F.add_months(F.lit(start_month), "snapshot").alias("snapshot_date"),
            "channel",
        )
        .agg(
            F.count("*").alias("outlets"),
            F.sum("credit_limit").alias("credit_limit_total"),
        )
    )
