"""Order value and on-time delivery metrics. ``orders`` is the current state of non-deleted orders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.conventions import DELIVERED, ORDER_SOURCES
from larder.functions.amounts import to_decimal, percent, round_for_reporting
from larder.functions.times import to_calendar_date, start_of_day, month_start
from larder.metrics.periods import date_in_range
from larder.operators.point_in_time import point_in_time_join
from larder.operators.ranks import exact_median
from larder.scratch import materialize

# Orders due this close to the latest order date may still be in transit, so they are not evaluated.
GRACE_DAYS = 2


def order_value_by_source_system(
    orders: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute the order count and the mean and total gross value per source, unadjusted and in whole rupees."""
    gross_value = to_decimal("order_value_gross")
    return (
        orders.where(date_in_range("order_date", start, end))
        .groupBy("source_system")
        .agg(
            F.count("*").alias("orders"),
            round_for_reporting(F.avg(gross_value), 0).alias("avg_order_value_gross"),
            round_for_reporting(F.sum(gross_value), 0).alias("total_order_value_gross"),
        )
    )


def service_level(
    orders: DataFrame, start: date, end: date, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return a one-row summary of how many of the period's due orders were delivered by their requested date."""
    outcome_conditions = {
        "evaluable_orders": F.lit(True),
        "delivered_on_time": _is_delivered() & _is_on_time(),
        "delivered_late": _is_delivered() & ~_is_on_time(),
        "not_delivered": ~_is_delivered(),
    }
    # Scan the orders once. One row per due date is small enough to compute the cutoff in a single-partition window.
    counts_by_due_date = orders.groupBy("requested_delivery_date").agg(
        F.max("order_date").alias("last_ordered"),
        *(
            F.count_if(date_in_range("order_date", start, end) & condition).alias(name)
            for name, condition in outcome_conditions.items()
        ),
    )
    return (
        counts_by_due_date.withColumn(
            "cutoff",
            F.date_sub(F.max("last_ordered").over(Window.partitionBy()), grace_days),
        )
        .where(F.col("requested_delivery_date") <= F.col("cutoff"))
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in outcome_conditions
            )
        )
        .withColumn(
            "service_level_pct", percent("delivered_on_time", "evaluable_orders", 2)
        )
    )


def service_level_by_channel_warehouse(
    orders: DataFrame, outlets: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Compute on-time delivery by the order's site and its outlet's channel as of the start of the order date."""
    due_orders = _filter_due_orders(orders, grace_days).where(
        F.col("order_date").isNotNull()
    )
    channel_history = outlets.select("outlet_code", "valid_from", "valid_to", "channel")
    timestamped_orders = due_orders.withColumn(
        "ordered_at", start_of_day(F.col("order_date"))
    )
    return (
        point_in_time_join(
            timestamped_orders, channel_history, "outlet_code", "ordered_at"
        )
        .groupBy("warehouse_code", "channel")
        .agg(
            F.count("*").alias("evaluable_orders"),
            F.count_if(_is_delivered() & _is_on_time()).alias("delivered_on_time"),
        )
        .withColumn(
            "service_level_pct", percent("delivered_on_time", "evaluable_orders", 2)
        )
    )


def order_source_comparability(orders: DataFrame) -> DataFrame:
    """Compute the mean and exact median order value per month and source, and the ratio to the other sources' mean."""
    group_keys = ["month", "source_system"]
    value_counts = materialize(
        orders.dropna(subset=["order_date", "source_system", "order_value_gross"])
        .groupBy(
            month_start("order_date").alias("month"),
            "source_system",
            F.col("order_value_gross").alias("value"),
        )
        .count()
    )
    totals = value_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("orders"),
        F.sum(to_decimal("value") * F.col("count")).alias("total"),
        F.sum(
            (F.col("value") - to_decimal("value").cast("double")) * F.col("count")
        ).alias("further_decimals"),
    )

    def sum_other_sources(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("month")) - F.col(column)

    other_sources_total = sum_other_sources("total").cast("double") + sum_other_sources(
        "further_decimals"
    )
    return (
        totals.join(
            exact_median(
                value_counts, "median_value", group_keys, "value", weight="count"
            ),
            group_keys,
        )
        .select(
            *group_keys,
            "orders",
            (
                (F.col("total").cast("double") + F.col("further_decimals"))
                / F.col("orders")
            ).alias("mean_value"),
            "median_value",
            F.try_divide(other_sources_total, sum_other_sources("orders")).alias(
                "others_mean_value"
            ),
        )
        .withColumn("value_ratio", F.try_divide("mean_value", "others_mean_value"))
    )


def order_value_uplift_model(
    orders: DataFrame, sources: Sequence[str] = ORDER_SOURCES
) -> DataFrame:
    """Estimate each source's gross value uplift factor relative to the first source, controlling for order size.

    Regresses log value on log line count and source indicators by ordinary least squares. The model has one
    common slope and an intercept per source, so it is solved exactly from per-source moments in a single
    aggregation. The solution is unique if every source has orders and at least one has orders of different
    sizes; otherwise the coefficients are null.
    """
    training_df = orders.where(F.col("source_system").isin(*sources)).where(
        "order_value_gross > 0 AND line_count > 0"
    )
    log_size = F.log("line_count")
    log_value = F.log("order_value_gross")
    moments = training_df.groupBy("source_system").agg(
        F.count("*").alias("orders"),
        F.avg(log_size).alias("mean_size"),
        F.avg(log_value).alias("mean_value"),
        F.regr_sxx(log_value, log_size).alias("sxx"),
        F.regr_sxy(log_value, log_size).alias("sxy"),
        (F.min("line_count") < F.max("line_count")).alias("sizes_differ"),
    )

    has_unique_solution = (F.count("*") == len(sources)) & F.bool_or("sizes_differ")
    slope = F.when(has_unique_solution, F.try_divide(F.sum("sxy"), F.sum("sxx")))

    def intercept(source: str) -> Column:
        is_source = F.col("source_system") == source
        return F.max(F.when(is_source, F.col("mean_value"))) - slope * F.max(
            F.when(is_source, F.col("mean_size"))
        )

    baseline, *other_sources = sources
    coefficients = {
        "intercept": intercept(baseline),
        "log_line_count": slope,
        **{source: intercept(source) - intercept(baseline) for source in other_sources},
    }
    coefficients_df = moments.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("training_orders"),
        *(coefficient.alias(term) for term, coefficient in coefficients.items()),
    )
    return coefficients_df.unpivot(
        "training_orders", list(coefficients), "term", "coefficient"
    ).select(
        "term",
        "coefficient",
        F.when(F.col("term").isin(other_sources), F.exp("coefficient")).alias(
            "value_factor"
        ),
        "training_orders",
    )


def _filter_due_orders(orders: DataFrame, grace_days: int) -> DataFrame:
    """Return the orders that were due at least ``grace_days`` before the latest order date in the dataset."""
    cutoff = orders.agg(F.date_sub(F.max("order_date"), grace_days)).scalar()
    return orders.where(F.col("requested_delivery_date") <= cutoff)


def _is_delivered() -> Column:
    return F.col("order_status") == DELIVERED


def _is_on_time() -> Column:
    return to_calendar_date("last_updated_ts") <= F.col("requested_delivery_date")
