"""Check whether the legacy weekly report double-counts redelivered lines and dates sales by ingest date.

The report is reconstructed from the raw feed with both defects reproduced, then compared with the published one.
``week_ending`` is the legacy report's column name; despite the name, it holds the first day of the week.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.conventions import FINANCE_WEEK_ANCHOR
from larder.functions.amounts import (
    to_decimal,
    gross_sales,
    percent,
    round_for_reporting,
)
from larder.functions.times import week_start
from larder.models.staging import merge_pos_layouts
from larder.sources.raw import RawData
from larder.sources.schemas import FINANCE_REPORT, POS
from larder.sources.warehouse import Warehouse

RECONSTRUCTION_TABLE = "reconciliation.legacy_reconstruction"
COMPARISON_TABLE = "reconciliation.legacy_comparison"


def reconstruct_legacy_report(
    raw_pos: DataFrame, anchor: date = FINANCE_WEEK_ANCHOR
) -> DataFrame:
    """Aggregate raw POS rows by ingest week and POS channel, without deduplicating."""
    return (
        merge_pos_layouts(raw_pos)
        .groupBy(week_start("ingest_date", anchor).alias("week_ending"), "channel")
        .agg(
            gross_sales().alias("reconstructed_gross_sales_inr"),
            F.sum("qty").alias("reconstructed_units_sold"),
            F.count_distinct("basket_id").alias("reconstructed_basket_count"),
        )
    )


def legacy_comparison(published: DataFrame, reconstructed: DataFrame) -> DataFrame:
    """Inner join the reports on week and channel. ``pct_diff`` is positive where reconstructed sales are higher."""
    sales_diff = to_decimal("reconstructed_gross_sales_inr") - to_decimal(
        "gross_sales_inr"
    )
    return published.join(reconstructed, ["week_ending", "channel"]).select(
        "week_ending",
        "channel",
        F.col("gross_sales_inr").alias("legacy_gross_sales_inr"),
        "reconstructed_gross_sales_inr",
        percent(sales_diff, to_decimal("gross_sales_inr"), 1).alias("pct_diff"),
        F.col("units_sold").alias("legacy_units_sold"),
        "reconstructed_units_sold",
    )


def summarize_reconciliation(comparison: DataFrame) -> DataFrame:
    """Summarize the overall fit in one row. A correlation near zero means the report is not derived from the feed."""
    amount_cols = ("legacy_gross_sales_inr", "reconstructed_gross_sales_inr")

    def has_variance(column: str, other_column: str) -> Column:
        paired_value = F.when(F.col(other_column).isNotNull(), F.col(column))
        return F.min(paired_value) < F.max(paired_value)

    # Spark's corr raises an error when either column is constant, so compute the Pearson coefficient explicitly.
    pearson = F.regr_sxy(*amount_cols) / F.sqrt(
        F.regr_sxx(*amount_cols) * F.regr_syy(*amount_cols)
    )
    correlation = F.when(
        has_variance(*amount_cols) & has_variance(*reversed(amount_cols)), pearson
    )
    return comparison.agg(
        F.count("*").alias("weeks_compared"),
        round_for_reporting(F.avg(F.abs(to_decimal("pct_diff"))), 1).alias(
            "avg_abs_pct_diff"
        ),
        *_pct_diff_min_max(),
        round_for_reporting(correlation, 3).alias("correlation"),
    )


def compute_reconciliation_bias(comparison: DataFrame) -> DataFrame:
    """Count, per channel, the weeks reconstructed above and below published sales, to reveal systematic bias."""
    return comparison.groupBy("channel").agg(
        F.count("*").alias("weeks_compared"),
        F.count_if(F.col("pct_diff") > 0).alias("weeks_above"),
        F.count_if(F.col("pct_diff") < 0).alias("weeks_below"),
        *_pct_diff_min_max(),
    )


def store_reconstruction(raw: RawData, warehouse: Warehouse) -> DataFrame:
    """Overwrite the reconstruction table and return its contents."""
    return warehouse.store(
        RECONSTRUCTION_TABLE, reconstruct_legacy_report(raw.read(POS))
    )


def store_comparison(raw: RawData, warehouse: Warehouse) -> DataFrame:
    """Overwrite the reconstruction and comparison tables, and return the comparison."""
    reconstructed = store_reconstruction(raw, warehouse)
    return warehouse.store(
        COMPARISON_TABLE, legacy_comparison(raw.read(FINANCE_REPORT), reconstructed)
    )


def _pct_diff_min_max() -> list[Column]:
    return [
        F.min("pct_diff").alias("min_pct_diff"),
        F.max("pct_diff").alias("max_pct_diff"),
    ]
