"""Query entry points, one per business question.

``data_dir`` is a built warehouse, a landing zone or a directory of raw tables. On raw input, a query is a
single lazy plan that reads only the feeds and columns it needs. Functions that write output accept an output
directory and default to shared scratch storage.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.conventions import BAND_HIGH_C
from larder.metrics import (
    baskets,
    catalogue,
    cold_chain,
    handling,
    orders,
    outlets,
    sales,
)
from larder.metrics.adhoc import ReadOnlySqlRunner
from larder.models.access import open_models
from larder.operators import compare
from larder.scratch import materialize, create_scratch_dir
from larder.sources.csv_files import export_csv, read_export
from larder.sources.warehouse import Warehouse

# Default reporting period, and the default reference date for "last month" and "last quarter".
DEFAULT_START_DATE = date(2025, 7, 1)
DEFAULT_END_DATE = date(2026, 2, 28)
DEFAULT_AS_OF_DATE = date(2026, 3, 3)

SALES_BY_QUARTER_REGION_AND_CATEGORY = """\
SELECT days.fiscal_year, days.fiscal_quarter, sites.region_name, sales.category,
       count(*) AS line_count,
       CAST(round(sum(CAST(sales.unit_price AS DECIMAL(24, 6)) * sales.qty), 2) AS DOUBLE) AS gross_sales_inr
FROM fact_sales AS sales
LEFT JOIN dim_date AS days ON days.calendar_date = sales.business_date
LEFT JOIN dim_warehouse AS sites ON sites.warehouse_code = sales.warehouse_code
GROUP BY ALL"""


def gross_sales_by_channel(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START_DATE,
    end: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Return gross sales per business date and channel."""
    return sales.gross_sales_by_channel(
        open_models(spark, data_dir).sales_with_outlet(), start, end
    )


def units_sold_eaches(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START_DATE,
    end: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Return units sold in eaches (individual items) per business date."""
    return sales.units_sold_eaches(
        open_models(spark, data_dir).sales_with_product(), start, end
    )


def basket_count(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START_DATE,
    end: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Count distinct baskets per business date and channel."""
    return baskets.basket_count(
        open_models(spark, data_dir).sales_with_outlet(), start, end
    )


def basket_count_approx(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a basket sketch per day and channel, then use the sketches to estimate daily, monthly and all-time counts."""
    sketches = baskets.build_daily_basket_sketches(
        open_models(spark, data_dir).sales_with_outlet()
    )
    return baskets.estimate_basket_counts(
        Warehouse(spark, warehouse_dir).store("reports.daily_basket_sketches", sketches)
    )


def sales_last_fiscal_quarter(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return gross sales per channel for the last complete fiscal quarter."""
    models = open_models(spark, data_dir)
    return sales.sales_last_fiscal_quarter(
        models.sales_with_outlet(), models.read("dim_date"), as_of
    )


def units_last_month(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return eaches sold last month, in total and by channel and category."""
    return sales.units_last_month(
        open_models(spark, data_dir).read("fact_sales"), as_of
    )


def channel_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for each combination of POS channel and outlet master channel."""
    return sales.channel_disagreement(open_models(spark, data_dir).sales_with_outlet())


def sales_figure_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily sales per channel by source file."""
    return sales.sales_figure_trace(open_models(spark, data_dir).sales_with_outlet())


def sales_restated_by_current_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by the outlet's channel at the time of sale and its current channel."""
    models = open_models(spark, data_dir)
    return sales.sales_restated_by_current_outlet(
        models.sales_with_outlet(), models.read("dim_outlet")
    )


def result_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the (business date, outlet, channel) combinations according to POS (left) and the outlet master (right)."""
    key_cols = ["business_date", "outlet_code"]
    outlet_channels = (
        open_models(spark, data_dir)
        .sales_with_outlet()
        .select(*key_cols, "channel_pos", "channel_master")
    )
    outlet_channels = materialize(outlet_channels.distinct())
    return compare.result_diff(
        outlet_channels.select(*key_cols, F.col("channel_pos").alias("channel")),
        outlet_channels.select(*key_cols, "channel_master"),
    )


def sales_extract_csv_export(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Export all sales lines to CSV, overwriting any previous export, and read the export back."""
    models = open_models(spark, data_dir)
    export_dir = export_dir or create_scratch_dir(spark, "export")
    extract_df = sales.build_sales_extract(
        models.read("stg_pos_transactions"), models.read("dim_outlet")
    )
    export_csv(extract_df, export_dir, catalog_name)
    return read_export(spark, export_dir)


def cold_chain_excursion_rate(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START_DATE,
    end: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Return the share of readings above the temperature limit per site, vendor and month."""
    readings = open_models(spark, data_dir).read_period(
        "fact_cold_chain_reading", start, end
    )
    return cold_chain.cold_chain_excursion_rate(readings, start, end)


def trip_breach_rate(
    spark: SparkSession,
    data_dir: str,
    pause: timedelta = cold_chain.TRIP_GAP_THRESHOLD,
    limit: float = BAND_HIGH_C,
) -> DataFrame:
    """Return the monthly share of trips that exceeded the temperature limit."""
    return cold_chain.trip_breach_rate(
        open_models(spark, data_dir).readings(), pause, limit
    )


def excursion_episodes(
    spark: SparkSession,
    data_dir: str,
    pause: timedelta = cold_chain.TRIP_GAP_THRESHOLD,
    limit: float = BAND_HIGH_C,
) -> DataFrame:
    """Return the periods during which each vehicle exceeded the temperature limit."""
    return cold_chain.excursion_episodes(
        open_models(spark, data_dir).readings(), pause, limit
    )


def temperature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate 5th, 50th and 95th temperature percentiles per site and month."""
    return cold_chain.temperature_quantiles(
        open_models(spark, data_dir).read("stg_reefer_telemetry")
    )


def warehouse_cycle_time_proxy(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START_DATE,
    end: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Return the mean daily gap between each site's median receive and dispatch times."""
    return handling.warehouse_cycle_time_proxy(
        open_models(spark, data_dir).read("fact_wms_scan_event"), start, end
    )


def cycle_time_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median receive and dispatch times per site and day."""
    return handling.cycle_time_daily_approx(
        open_models(spark, data_dir).read("stg_wms_scan_events")
    )


def dock_to_dispatch_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median receive-to-dispatch time per site, for goods whose scans can be linked."""
    return handling.dock_to_dispatch_cycle_time(
        open_models(spark, data_dir).read("stg_wms_scan_events")
    )


def wms_missing_scan_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of missing scans per site and stage."""
    return handling.wms_missing_scan_rate(
        open_models(spark, data_dir).read("stg_wms_scan_events")
    )


def wms_job_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scan events into handling jobs."""
    return handling.wms_job_stitching(
        open_models(spark, data_dir).read("stg_wms_scan_events")
    )


def channel_reclassification_history(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START_DATE,
    end: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Return outlet channel changes with the previous channel, new channel and time of change."""
    return outlets.channel_reclassification_history(
        open_models(spark, data_dir).read("dim_outlet"), start, end
    )


def outlet_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_month: date = DEFAULT_START_DATE,
    last_month: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Return outlet counts and credit per channel at the start of each month."""
    return outlets.outlet_monthly_snapshots(
        open_models(spark, data_dir).read("dim_outlet"), first_month, last_month
    )


def order_value_by_source_system(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START_DATE,
    end: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Return order count and value per source system."""
    return orders.order_value_by_source_system(
        open_models(spark, data_dir).read("orders_current"), start, end
    )


def service_level(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START_DATE,
    end: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Return the share of due orders delivered on time."""
    return orders.service_level(
        open_models(spark, data_dir).read("orders_current"), start, end
    )


def service_level_by_channel_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time delivery rate per site and channel."""
    models = open_models(spark, data_dir)
    return orders.service_level_by_channel_warehouse(
        models.read("orders_current"), models.read("dim_outlet")
    )


def order_source_comparability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source system's monthly order values with those of the other sources."""
    return orders.order_source_comparability(
        open_models(spark, data_dir).read("orders_current")
    )


def order_value_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source system's order value uplift, controlling for order size."""
    return orders.order_value_uplift_model(
        open_models(spark, data_dir).read("orders_current")
    )


def kpi_catalogue_run(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START_DATE,
    end: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Run the full KPI catalogue against one warehouse, building it first if ``data_dir`` holds raw input."""
    return catalogue.run_catalogue(
        open_models(spark, data_dir).in_warehouse(catalogue.SOURCE_TABLES), start, end
    )


def adhoc_sql_readonly(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Query sales by fiscal quarter, region and category in read-only SQL, and add the query text to the result."""
    sql_runner = ReadOnlySqlRunner(
        open_models(spark, data_dir).in_warehouse(
            ["fact_sales", "dim_date", "dim_warehouse"]
        )
    )
    result = sql_runner.answer(
        SALES_BY_QUARTER_REGION_AND_CATEGORY,
        export_dir or create_scratch_dir(spark, "export"),
    )
    return result.rows.withColumn("query_text", F.lit(result.query_text))
