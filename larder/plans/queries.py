"""Entry points for each layer build and audit, run against a landing zone or a directory of raw tables.

If ``warehouse_dir`` is omitted, tables are kept in shared scratch space until the application ends.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.models.access import open_models
from larder.models.catalog import derive_model, materialize
from larder.plans import audits, layers
from larder.sources.raw import open_raw
from larder.sources.schemas import CASE_SIZES
from larder.sources.warehouse import Warehouse


def staging_layer_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the staging layer and report the number of duplicates dropped."""
    return layers.build_staging_layer(
        open_raw(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def clean_layer_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the clean layer and summarise each CDC replay."""
    return layers.build_clean_layer(
        open_raw(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def marts_layer_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the upstream staging and clean tables, then build and audit the marts layer."""
    raw = open_raw(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    materialize(raw, warehouse, layers.MARTS_INPUTS)
    return layers.build_marts_layer(raw, warehouse)


def sales_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sale lines missing a channel or a category after the dimension joins."""
    return audits.sales_join_misses(open_models(spark, data_dir).read("fact_sales"))


def warehouse_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and scans with no matching warehouse site."""
    models = open_models(spark, data_dir)
    return audits.warehouse_join_misses(
        {name: models.read(name) for name in audits.SITE_FACT_TABLES}
    )


def lookup_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the manually maintained case sizes that differ from the product master."""
    raw = open_raw(spark, data_dir)
    return audits.lookup_agreement(
        raw.read(CASE_SIZES), derive_model(raw, "dim_product")
    )
