"""Marts layer: the star schema. Fact rows record their source file and are kept even when no dimension row matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.conventions import BAND_HIGH_C, BAND_LOW_C
from larder.functions.units import band_flags, to_eaches
from larder.operators.point_in_time import multi_point_in_time_join, point_in_time_join

# Outlet attributes added to each sales line, as a mapping of fact column name to dimension column name.
OUTLET_ATTRIBUTES = {
    "channel_master": "channel",
    "outlet_format": "outlet_format",
    "outlet_city": "city",
    "route_code": "route_code",
    "warehouse_code": "warehouse_code",
}
PRODUCT_ATTRIBUTES = ("category", "brand", "is_chilled", "gst_rate_pct")
SITE_ATTRIBUTES = ("warehouse_name", "region_name")
_STAGING_ONLY_COLUMNS = (
    "loyalty_id",
    "till_id",
    "cashier_id",
    "source_file",
    "ingest_date",
    "first_load",
    "kept_load",
)


def dim_date(calendar: DataFrame) -> DataFrame:
    """Build the date dimension from Finance's April-to-March fiscal calendar, which is never recalculated."""
    return calendar.withColumn("is_weekend", F.col("is_weekend") != 0)


def dim_warehouse(sites: DataFrame) -> DataFrame:
    """Build the warehouse dimension, with one row per site. Names are not necessarily unique."""
    return sites.select(
        "warehouse_code",
        "warehouse_name",
        "city",
        "region_name",
        "timezone",
        "chilled_capacity_pallets",
    )


def dim_carrier(carriers: DataFrame) -> DataFrame:
    """Build the carrier dimension, with one row per carrier. No feed has a carrier key, so no fact references it."""
    return carriers.select(
        "carrier_id", "carrier_name", "transport_mode", "sla_hours", "rate_per_km"
    )


def join_outlet_attributes(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Join outlet attributes as of the time of sale, renaming the POS channel to ``channel_pos``.

    Dimension validity ranges are in UTC, so the join uses the sale's UTC timestamp rather than local time.
    """
    lines = lines.withColumnRenamed("channel", "channel_pos")
    return point_in_time_join(
        lines, _select_outlet_versions(outlets), "outlet_code", "event_ts_utc"
    )


def join_product_attributes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join product attributes as of the time of sale, and derive ``qty_eaches`` from that version's case pack size."""
    return _add_qty_eaches(
        point_in_time_join(
            lines, _select_product_versions(products), "sku_code", "event_ts_utc"
        )
    )


def _select_outlet_versions(outlets: DataFrame) -> DataFrame:
    attributes = [
        F.col(dim_col).alias(fact_col)
        for fact_col, dim_col in OUTLET_ATTRIBUTES.items()
    ]
    return outlets.select("outlet_code", "valid_from", "valid_to", *attributes)


def _select_product_versions(products: DataFrame) -> DataFrame:
    return products.select(
        "sku_code", "valid_from", "valid_to", *PRODUCT_ATTRIBUTES, "case_pack"
    )


def _add_qty_eaches(lines: DataFrame) -> DataFrame:
    return lines.withColumn("qty_eaches", to_eaches("qty", "uom", "case_pack")).drop(
        "case_pack"
    )


def join_site_attributes(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Left join the site name and region, placing the new columns after ``warehouse_code``."""
    insert_index = df.columns.index("warehouse_code") + 1
    joined = df.join(
        sites.select("warehouse_code", *SITE_ATTRIBUTES), "warehouse_code", "left"
    )
    return joined.select(
        *df.columns[:insert_index], *SITE_ATTRIBUTES, *df.columns[insert_index:]
    )


def fact_sales(
    lines: DataFrame, outlets: DataFrame, products: DataFrame, wide: bool = False
) -> DataFrame:
    """Build the sales fact: one row per staged POS line, with outlet and product attributes as of the time of sale.

    Set ``wide`` when writing all columns: the lines are shuffled once and the output is partitioned by day.
    """
    if wide:
        dimensions = {
            "outlet_code": _select_outlet_versions(outlets),
            "sku_code": _select_product_versions(products),
        }
        lines = lines.drop(*_STAGING_ONLY_COLUMNS).withColumnRenamed(
            "channel", "channel_pos"
        )
        sales = _add_qty_eaches(
            multi_point_in_time_join(
                lines, dimensions, "event_ts_utc", "business_date", spread_by="txn_id"
            )
        )
    else:
        sales = join_product_attributes(
            join_outlet_attributes(lines, outlets), products
        )
    return sales.select(
        "txn_id",
        "txn_line_no",
        "basket_id",
        "outlet_code",
        "sku_code",
        "business_date",
        "event_ts_utc",
        "event_ts_ist",
        "channel_pos",
        *OUTLET_ATTRIBUTES,
        *PRODUCT_ATTRIBUTES,
        "qty",
        "uom",
        "qty_eaches",
        "unit_price",
        "discount_amount",
        "tax_amount",
        "payment_mode",
        "promo_code",
        "source_path",
    )


def fact_cold_chain_reading(
    readings: DataFrame,
    sites: DataFrame,
    low: float = BAND_LOW_C,
    high: float = BAND_HIGH_C,
) -> DataFrame:
    """Build the cold chain fact: one row per staged reading, with site attributes and temperature band flags."""
    flagged = join_site_attributes(readings, sites).withColumns(
        band_flags("temp_c", low, high)
    )
    return flagged.select(
        "device_id",
        "telemetry_vendor",
        "firmware_version",
        "vehicle_registration",
        "route_code",
        "warehouse_code",
        *SITE_ATTRIBUTES,
        "gateway_id",
        "reading_ts_utc",
        "temp_value",
        "temp_unit_resolved",
        "temp_c",
        "above_band",
        "below_band",
        "humidity_pct",
        "door_open_flag",
        "battery_pct",
        "gps_lat",
        "gps_lon",
        "source_dt",
        "source_path",
    )


def fact_wms_scan_event(scans: DataFrame, sites: DataFrame) -> DataFrame:
    """Build the WMS scan fact: one row per staged scan, with site attributes. Scans are not linked to each other here."""
    return join_site_attributes(scans, sites)
