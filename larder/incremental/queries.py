"""Entry points for the incremental jobs. Each applies the raw input one load at a time and returns the result.

``cuts`` are the ingest dates on which a new load starts. Without a ``warehouse_dir``, the tables start
empty in shared scratch space.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.incremental import loads, refresh, sales
from larder.models.catalog import MODELS, read_models, get_model_table
from larder.plans.audits import count_rows_by_table
from larder.sources.raw import RawData, open_raw
from larder.sources.warehouse import Warehouse

LOAD_CUTS = (date(2025, 12, 1), date(2026, 2, 1))


def pos_incremental_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[date] = LOAD_CUTS,
) -> DataFrame:
    """Incrementally merge POS lines and return the staging table."""
    warehouse = _apply_loads(
        loads.load_pos_lines, open_raw(spark, data_dir), warehouse_dir, cuts
    )
    return get_model_table(warehouse, "stg_pos_transactions").read()


def orders_current_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[date] = LOAD_CUTS,
) -> DataFrame:
    """Incrementally upsert order changes and return the current orders."""
    warehouse = _apply_loads(
        loads.load_orders, open_raw(spark, data_dir), warehouse_dir, cuts
    )
    return get_model_table(warehouse, "orders_current").read()


def dim_outlet_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[date] = LOAD_CUTS,
) -> DataFrame:
    """Incrementally merge outlet changes and return the SCD Type 2 outlet dimension."""
    job = partial(loads.load_history, history="dim_outlet")
    return get_model_table(
        _apply_loads(job, open_raw(spark, data_dir), warehouse_dir, cuts), "dim_outlet"
    ).read()


def fact_sales_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[date] = LOAD_CUTS,
) -> DataFrame:
    """Incrementally refresh and return the sales fact table."""
    warehouse = _apply_loads(
        sales.refresh_fact_sales, open_raw(spark, data_dir), warehouse_dir, cuts
    )
    return get_model_table(warehouse, "fact_sales").read()


def daily_sales_restatements(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[date] = LOAD_CUTS,
) -> DataFrame:
    """Return the log of changes that each load made to the published daily sales."""
    warehouse = _apply_loads(
        sales.restate_daily_sales, open_raw(spark, data_dir), warehouse_dir, cuts
    )
    return warehouse.read(sales.RESTATEMENTS_TABLE)


def warehouse_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[date] = LOAD_CUTS,
) -> DataFrame:
    """Incrementally refresh all twelve tables and return their row counts."""
    warehouse = _apply_loads(
        refresh.refresh_warehouse, open_raw(spark, data_dir), warehouse_dir, cuts
    )
    return count_rows_by_table(read_models(warehouse, MODELS))


def _apply_loads(
    job: Callable[[RawData, Warehouse, loads.Load], None],
    raw: RawData,
    warehouse_dir: str | None,
    cuts: Sequence[date],
) -> Warehouse:
    warehouse = Warehouse(raw.spark, warehouse_dir)
    for load in loads.split_load_windows(cuts):
        job(raw, warehouse, load)
    return warehouse
