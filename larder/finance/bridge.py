"""Variance bridge from published to governed weekly sales, broken down by cause."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.conventions import FINANCE_WEEK_ANCHOR
from larder.functions.amounts import to_decimal, gross_value, round_for_reporting
from larder.functions.times import week_start
from larder.models.marts import join_outlet_attributes
from larder.models.staging import merge_pos_layouts, stg_pos_transactions
from larder.operators.frames import union_by_name


def build_finance_gap_bridge(
    raw_pos: DataFrame,
    outlets: DataFrame,
    published: DataFrame,
    anchor: date = FINANCE_WEEK_ANCHOR,
) -> DataFrame:
    """Break down the gap per week and channel, so that published + unexplained + the three effects = governed.

    Sales are aggregated four times with cumulative corrections: raw, deduplicated, dated by business date
    instead of ingest date, and attributed to the outlet master's channel instead of the POS channel.
    Each effect is the delta between consecutive totals; the raw total minus the published one is unexplained.
    """
    gross_amount = gross_value().alias("value")
    raw_totals = (
        merge_pos_layouts(raw_pos)
        .groupBy(
            F.lit("raw").alias("step"),
            week_start("ingest_date", anchor).alias("week_ending"),
            "channel",
        )
        .agg(gross_amount)
    )

    def step_key(step: str, week_col: str, channel_col: str) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            F.col(week_col).alias("week_ending"),
            F.col(channel_col).alias("channel"),
        )

    # Aggregate the staged lines once, so only the small aggregated result is exploded into the three steps.
    step_keys = F.array(
        step_key("deduplicated", "arrival_week", "channel_pos"),
        step_key("redated", "sale_week", "channel_pos"),
        step_key("governed", "sale_week", "channel_master"),
    )
    staged_totals = (
        join_outlet_attributes(stg_pos_transactions(raw_pos), outlets)
        .groupBy(
            week_start("ingest_date", anchor).alias("arrival_week"),
            week_start("business_date", anchor).alias("sale_week"),
            "channel_pos",
            "channel_master",
        )
        .agg(gross_amount)
        .select(F.inline(step_keys), "value")
        .where(F.col("week_ending").isNotNull())
    )

    def step_total(step: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("step") == step, F.col("value"))), F.lit(0)
        )

    published_total = F.max("gross_sales_inr")
    return (
        union_by_name(
            [
                raw_totals,
                staged_totals,
                published.select("week_ending", "channel", "gross_sales_inr"),
            ]
        )
        .groupBy("week_ending", "channel")
        .agg(
            published_total.alias("published_inr"),
            round_for_reporting(step_total("raw") - to_decimal(published_total)).alias(
                "unexplained_inr"
            ),
            round_for_reporting(step_total("deduplicated") - step_total("raw")).alias(
                "duplicates_effect_inr"
            ),
            round_for_reporting(
                step_total("redated") - step_total("deduplicated")
            ).alias("dating_effect_inr"),
            round_for_reporting(step_total("governed") - step_total("redated")).alias(
                "channel_effect_inr"
            ),
            round_for_reporting(step_total("governed")).alias("governed_inr"),
        )
    )
