"""Entry points that run a stream over all available raw files and return its output table.

When called again with the same ``warehouse_dir``, a stream resumes from its checkpoint and processes only
new files. Without one, it starts with an empty warehouse in a shared scratch directory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.models.catalog import get_model_table
from larder.sources.raw import RawData, open_raw
from larder.sources.warehouse import Warehouse
from larder.streaming import handling, masters, sales, telemetry


def stream_pos_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the staged POS transaction lines."""
    return get_model_table(
        _run_until_caught_up(sales.start_pos_staging, spark, data_dir, warehouse_dir),
        "stg_pos_transactions",
    ).read()


def stream_gross_sales_by_channel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return gross sales per channel and business date."""
    return _run_until_caught_up(
        sales.start_daily_sales, spark, data_dir, warehouse_dir
    ).read(sales.LIVE_SALES_TABLE)


def stream_cold_chain_hourly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the reading count, excursion count and peak temperature per site and hour."""
    return _run_until_caught_up(
        telemetry.start_cold_chain_hourly, spark, data_dir, warehouse_dir
    ).read(telemetry.HOURLY_TABLE)


def stream_gateway_outages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each gateway's outages, defined as consecutive days without readings."""
    return _run_until_caught_up(
        telemetry.start_gateway_outages, spark, data_dir, warehouse_dir
    ).read(telemetry.OUTAGES_TABLE)


def stream_wms_scan_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the WMS scan event fact table."""
    return get_model_table(
        _run_until_caught_up(handling.start_scan_facts, spark, data_dir, warehouse_dir),
        "fact_wms_scan_event",
    ).read()


def stream_dispatch_matching(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return dispatch scans joined to earlier receive scans of the same pallet load."""
    return _run_until_caught_up(
        handling.start_dispatch_matching, spark, data_dir, warehouse_dir
    ).read(handling.PAIRS_TABLE)


def stream_orders_current(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest state of each order that has not been deleted."""
    return get_model_table(
        _run_until_caught_up(
            masters.start_orders_current, spark, data_dir, warehouse_dir
        ),
        "orders_current",
    ).read()


def stream_dim_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 product dimension."""
    start_query = partial(masters.start_history, history="dim_product")
    return get_model_table(
        _run_until_caught_up(start_query, spark, data_dir, warehouse_dir), "dim_product"
    ).read()


def _run_until_caught_up(
    start_query: Callable[[RawData, Warehouse], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    start_query(open_raw(spark, data_dir), warehouse).awaitTermination()
    return warehouse
