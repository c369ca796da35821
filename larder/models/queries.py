"""Entry points that each build one warehouse table from raw input, write it and read it back.

``data_dir`` is a landing zone or a directory of raw tables.
If ``warehouse_dir`` is omitted, the table is kept in shared scratch storage until the application ends.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.models import staging
from larder.models.catalog import materialize, get_model_table
from larder.sources.raw import RawData, open_raw
from larder.sources.schemas import TELEMETRY
from larder.sources.warehouse import Warehouse


def build_table(raw: RawData, name: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build one table from raw input in either layout, overwriting any existing table, and read it back."""
    warehouse = Warehouse(raw.spark, warehouse_dir)
    materialize(raw, warehouse, [name])
    return get_model_table(warehouse, name).read()


def stg_pos_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the staging table of deduplicated POS lines with their business date."""
    return build_table(open_raw(spark, data_dir), "stg_pos_transactions", warehouse_dir)


def stg_reefer_telemetry(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the staging table of deduplicated reefer readings, normalized to UTC and Celsius."""
    return build_table(open_raw(spark, data_dir), "stg_reefer_telemetry", warehouse_dir)


def stg_wms_scan_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the staging table of WMS scan events with parsed timestamps."""
    return build_table(open_raw(spark, data_dir), "stg_wms_scan_events", warehouse_dir)


def dim_outlet(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD2 outlet dimension."""
    return build_table(open_raw(spark, data_dir), "dim_outlet", warehouse_dir)


def dim_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD2 product dimension."""
    return build_table(open_raw(spark, data_dir), "dim_product", warehouse_dir)


def orders_current(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the current-state orders table, excluding deleted orders."""
    return build_table(open_raw(spark, data_dir), "orders_current", warehouse_dir)


def fact_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the sales fact, with outlet and product attributes as of the time of sale."""
    return build_table(open_raw(spark, data_dir), "fact_sales", warehouse_dir)


def fact_cold_chain_reading(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the cold chain fact, with site attributes and temperature band flags."""
    return build_table(
        open_raw(spark, data_dir), "fact_cold_chain_reading", warehouse_dir
    )


def fact_wms_scan_event(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the WMS scan fact, with site attributes."""
    return build_table(open_raw(spark, data_dir), "fact_wms_scan_event", warehouse_dir)


def telemetry_dedup_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings across all files, keeping the first delivery of each. The result is not stored."""
    return staging.telemetry_dedup_across_files(
        open_raw(spark, data_dir).read(TELEMETRY)
    )
