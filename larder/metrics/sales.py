"""Sales metrics. ``sales`` is the sales fact table, or staged lines joined to only the dimension a metric needs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.amounts import gross_sales, gross_value, round_for_reporting
from larder.functions.times import DAY, month_start
from larder.metrics.periods import date_in_range
from larder.operators.frames import null_safe_join, union_with_label
from larder.operators.point_in_time import point_in_time_join
from larder.scratch import materialize


def gross_sales_by_channel(sales: DataFrame, start: date, end: date) -> DataFrame:
    """Aggregate gross sales, unconverted units and line count by business date and outlet channel at the time of sale."""
    return daily_channel_sales(sales.where(date_in_range("business_date", start, end)))


def daily_channel_sales(sales: DataFrame) -> DataFrame:
    """Compute :func:`gross_sales_by_channel` for all dates. Lines with no matching outlet version get a null channel."""
    return (
        sales.where(F.col("business_date").isNotNull())
        .groupBy(_channel_column(), "business_date")
        .agg(
            gross_sales().alias("gross_sales_inr"),
            F.sum("qty").alias("units_sold_native"),
            _line_count(),
        )
    )


def units_sold_eaches(sales: DataFrame, start: date, end: date) -> DataFrame:
    """Sum eaches sold per business date, with cases converted using the case pack size at the time of sale."""
    period_sales = sales.where(date_in_range("business_date", start, end))
    return period_sales.groupBy("business_date").agg(
        F.sum("qty_eaches").alias("units_sold_eaches")
    )


def sales_last_fiscal_quarter(
    sales: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Return gross sales per channel for the latest fiscal quarter that ended before ``as_of``."""
    quarter_cols = ["fiscal_year", "fiscal_quarter"]
    last_complete_quarter = (
        calendar.groupBy(*quarter_cols)
        .agg(F.max("calendar_date").alias("last_day"))
        .where(F.col("last_day") < as_of)
        .orderBy(F.desc("last_day"))
        .limit(1)
    )
    quarter_dates = calendar.join(
        last_complete_quarter, quarter_cols, "left_semi"
    ).selectExpr("calendar_date AS business_date", *quarter_cols)
    return (
        sales.join(quarter_dates, "business_date")
        .groupBy(*quarter_cols, _channel_column())
        .agg(gross_sales().alias("gross_sales_inr"), _line_count())
    )


def units_last_month(
    sales: DataFrame, as_of: date, by: Sequence[str] = ("channel", "category")
) -> DataFrame:
    """Return eaches sold in the calendar month before ``as_of``.

    The result has 'detail' rows grouped by the ``by`` columns and always one 'total' row.
    ``unconverted_lines`` counts the lines excluded because their quantity or case pack size is missing.
    """
    last_day = as_of.replace(day=1) - DAY
    first_day = last_day.replace(day=1)
    detail = (
        sales.where(date_in_range("business_date", first_day, last_day))
        .withColumnRenamed("channel_master", "channel")
        .groupBy(*by)
        .agg(
            F.sum("qty_eaches").alias("units"),
            F.count_if(F.col("qty_eaches").isNull()).alias("unconverted"),
        )
    )
    total = detail.agg(
        F.sum("units").alias("units"), F.sum("unconverted").alias("unconverted")
    )
    return union_with_label(
        "grain", {"detail": detail, "total": total} if by else {"total": total}
    ).select(
        F.lit(first_day).alias("month"),
        "grain",
        *by,
        F.col("units").alias("units_sold_eaches"),
        F.coalesce("unconverted", F.lit(0)).alias("unconverted_lines"),
    )


def channel_disagreement(sales: DataFrame) -> DataFrame:
    """Aggregate line count and sales by POS channel and master channel, to show how stale the POS channel is."""
    channels_match = F.col("channel_pos").eqNullSafe(F.col("channel_master"))
    return sales.groupBy("channel_pos", "channel_master").agg(
        channels_match.alias("agrees"),
        _line_count(),
        gross_sales().alias("gross_sales_inr"),
    )


def sales_figure_trace(sales: DataFrame) -> DataFrame:
    """Break down each daily channel total, ``figure_inr``, by the source files of its lines."""
    group_cols = ["business_date", "channel"]
    sales_by_file = materialize(
        sales.groupBy("business_date", _channel_column(), "source_path").agg(
            _line_count(),
            gross_value().alias("value"),
            F.min("txn_id").alias("first_txn_id"),
        )
    )
    # Use a join, because a window would send all file rows for a date and channel to a single task.
    totals = sales_by_file.groupBy(*group_cols).agg(
        round_for_reporting(F.sum("value")).alias("figure_inr")
    )
    return null_safe_join(sales_by_file, totals, group_cols).select(
        *group_cols,
        "source_path",
        "line_count",
        round_for_reporting("value").alias("gross_sales_inr"),
        "figure_inr",
        "first_txn_id",
    )


def sales_restated_by_current_outlet(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Aggregate monthly sales by outlet channel at the time of sale and current channel, to show restatement impact."""
    # Pre-aggregate by outlet and month so that high-volume outlets do not skew the join.
    monthly_outlet_sales = (
        sales.where(F.col("business_date").isNotNull())
        .withColumnRenamed("channel_master", "channel_at_sale")
        .groupBy(
            month_start("business_date").alias("month"),
            "channel_at_sale",
            "outlet_code",
        )
        .agg(_line_count(), gross_value().alias("value"))
    )
    current_channels = outlets.where("is_current").select(
        "outlet_code", F.col("channel").alias("channel_today")
    )
    return (
        monthly_outlet_sales.join(current_channels, "outlet_code", "left")
        .groupBy("month", "channel_at_sale", "channel_today")
        .agg(
            F.count("outlet_code").alias("outlets"),
            F.sum("line_count").alias("line_count"),
            round_for_reporting(F.sum("value")).alias("gross_sales_inr"),
        )
    )


def build_sales_extract(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Build the analyst extract of staged POS lines, with the outlet name as of the time of sale."""
    outlet_names = outlets.select(
        "outlet_code", "valid_from", "valid_to", "outlet_name"
    )
    return point_in_time_join(
        lines, outlet_names, "outlet_code", "event_ts_utc"
    ).select(
        "txn_id",
        "txn_line_no",
        "business_date",
        "event_ts_utc",
        "outlet_code",
        "outlet_name",
        "sku_code",
        "qty",
        "unit_price",
        "promo_code",
        "source_path",
    )


def _channel_column() -> Column:
    return F.col("channel_master").alias("channel")


def _line_count() -> Column:
    return F.count("*").alias("line_count")
