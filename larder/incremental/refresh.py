"""Nightly incremental refresh of all twelve tables from a single load, as an alternative to a full build."""

from functools import partial

from larder.incremental.loads import Load, load_orders
from larder.incremental.merge import insert_new_rows
from larder.incremental.sales import refresh_fact_sales
from larder.models.catalog import (
    MODELS,
    SOURCE_DATE_COLUMN,
    materialize,
    get_model_table,
)
from larder.operators.frames import collect_distinct_dates
from larder.session import run_concurrently
from larder.sources.days import is_clustered_by_day
from larder.sources.raw import RawData
from larder.sources.schemas import PARTITION_COLUMNS
from larder.sources.warehouse import Warehouse

_LOOKUP_DIMENSIONS = ("dim_date", "dim_warehouse", "dim_carrier")


def refresh_warehouse(raw: RawData, warehouse: Warehouse, load: Load) -> None:
    """Apply a load to every table, so that each matches a full build over all applied loads.

    The lookup dimensions are small and are fully reloaded. Readings and scans keep the site name they were
    written with, so renaming a site requires a full build.
    """
    jobs = [
        partial(refresh_fact_sales, raw, warehouse, load),
        partial(load_orders, raw, warehouse, load),
        partial(_load_site_events, raw, warehouse, load, "fact_cold_chain_reading"),
        partial(_load_site_events, raw, warehouse, load, "fact_wms_scan_event"),
        partial(materialize, raw, warehouse, _LOOKUP_DIMENSIONS),
    ]
    run_concurrently(warehouse.spark, jobs)


def _load_site_events(
    raw: RawData, warehouse: Warehouse, load: Load, fact_name: str
) -> None:
    """Insert a load's readings or scans into their staging and fact tables. Both feeds are append-only."""
    fact_model = MODELS[fact_name]
    staging_name, sites_name = fact_model.inputs
    (feed,) = MODELS[staging_name].inputs
    source_df = load.rows(raw.for_copying(), feed)
    staging_table = get_model_table(warehouse, staging_name)
    staged_df = MODELS[staging_name].to_store(source_df)
    is_clustered = is_clustered_by_day(source_df, PARTITION_COLUMNS[feed])
    insert_new_rows(
        staging_table,
        staged_df,
        staged_df.columns,
        SOURCE_DATE_COLUMN,
        SOURCE_DATE_COLUMN if is_clustered else None,
    )
    fact_df = fact_model.to_store(
        staging_table.for_copying(
            collect_distinct_dates(source_df, PARTITION_COLUMNS[feed])
        ),
        raw.read(sites_name),
    )
    insert_new_rows(
        get_model_table(warehouse, fact_name),
        fact_df,
        staged_df.columns,
        fact_model.day_column,
        SOURCE_DATE_COLUMN,
    )
