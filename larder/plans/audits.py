"""Completeness and consistency metrics for built layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import mapped
from larder.models.catalog import MODELS
from larder.operators.frames import union_by_name, union_with_label

SITE_FACT_TABLES = ("fact_cold_chain_reading", "fact_wms_scan_event")


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``layer``, ``table_name`` and ``row_count`` of each model."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    layer = mapped("table_name", {name: MODELS[name].layer for name in tables})
    return union_with_label("table_name", counts).select(layer.alias("layer"), "*")


def summarize_cdc_replay(
    table: DataFrame, change_log: DataFrame, key: str
) -> DataFrame:
    """Return one row counting a table's total rows, current rows and change log keys, including deleted keys."""
    is_current = F.col("is_current") if "is_current" in table.columns else F.lit(True)
    counts = table.agg(
        F.count("*").alias("row_count"), F.count_if(is_current).alias("current_rows")
    )
    return counts.withColumn("log_keys", change_log.agg(F.count_distinct(key)).scalar())


def sales_join_misses(sales: DataFrame) -> DataFrame:
    """Return one row counting sale lines with a null master channel and with a null category, regardless of cause."""
    return sales.agg(
        F.count_if(F.col("channel_master").isNull()).alias("outlet_join_misses"),
        F.count_if(F.col("category").isNull()).alias("product_join_misses"),
        F.count("*").alias("row_count"),
    )


def warehouse_join_misses(fact_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows with a null ``warehouse_name`` in each fact table."""
    unmatched_count = F.count_if(F.col("warehouse_name").isNull()).alias(
        "warehouse_join_misses"
    )
    counts = {
        name: df.agg(unmatched_count, F.count("*").alias("row_count"))
        for name, df in fact_tables.items()
    }
    return union_with_label("table_name", counts)


def lookup_agreement(case_sizes: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row counting manually maintained case sizes that differ from the current product version."""
    return case_sizes.join(products.where("is_current"), "sku_code").agg(
        F.count_if(F.col("eaches_per_case") != F.col("case_pack")).alias(
            "case_pack_disagreements"
        )
    )


def compute_fact_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each fact table's total and unmatched row counts as ``table_name``, ``measure`` and ``value``."""
    sales_metrics = union_with_label(
        "table_name", {"fact_sales": sales_join_misses(tables["fact_sales"])}
    )
    return union_by_name(
        [
            unpivot_counts(sales_metrics),
            unpivot_counts(
                warehouse_join_misses({name: tables[name] for name in SITE_FACT_TABLES})
            ),
        ]
    )


def unpivot_counts(counts: DataFrame) -> DataFrame:
    """Unpivot count columns into ``measure`` and ``value`` rows for each ``table_name``."""
    return counts.unpivot("table_name", None, "measure", "value")
