"""Basket counts: exact per day, and approximate over longer periods."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.times import month_start
from larder.metrics.periods import date_in_range

# 2^14 registers: a sketch of at most 16 KB with a standard error of 0.8%.
SKETCH_PRECISION = 14


def basket_count(sales: DataFrame, start: date, end: date) -> DataFrame:
    """Count distinct baskets per channel and business day. A basket that spans groups is counted in each."""
    return (
        sales.where(date_in_range("business_date", start, end))
        .groupBy(F.col("channel_master").alias("channel"), "business_date")
        .agg(F.count_distinct("basket_id").alias("basket_count"))
    )


def build_daily_basket_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of baskets per business day and channel. Unlike counts, sketches are mergeable."""
    # Hash the ID first: sketches ignore empty strings, which are valid basket IDs.
    basket_hash = F.when(F.col("basket_id").isNotNull(), F.xxhash64("basket_id"))
    return (
        sales.where(F.col("business_date").isNotNull())
        .groupBy("business_date", F.col("channel_master").alias("channel"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(basket_hash, SKETCH_PRECISION).alias("baskets"),
        )
    )


def estimate_basket_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct baskets per channel at the 'day', 'month' and 'all' grains by merging daily sketches."""
    period_start_by_grain = F.create_map(
        *(F.lit("day"), F.col("business_date")),
        *(F.lit("month"), month_start("business_date")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        sketches.select(
            "*", F.explode(period_start_by_grain).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start", "channel")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("baskets")).alias("approx_baskets"),
        )
    )
