"""Staging layer: normalization and deduplication of the event feeds. Late-arriving and incomplete rows are kept."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.conventions import BUSINESS_DAY_OFFSET, FIRMWARE_CLOCK_SKEW, VENDOR_UNITS
from larder.functions.columns import coalesce_renamed
from larder.functions.times import (
    business_date,
    to_business_time,
    correct_clock_skew,
    to_calendar_date,
    parse_time,
)
from larder.functions.units import resolve_unit, to_celsius
from larder.operators.dedup import dedup_across_deliveries, dedup_by_key, dedup_exact

LINE_KEY = ("txn_id", "txn_line_no")


def merge_pos_layouts(raw: DataFrame) -> DataFrame:
    """Coalesce the quantity columns of both POS schema versions into ``qty``."""
    return raw.withColumn("qty", coalesce_renamed("qty", "quantity_units")).drop(
        "quantity_units"
    )


def pos_dedup_order() -> list[Column]:
    """Return the sort order for deduplicating POS lines: earliest sale time (nulls last), then earliest delivery."""
    return [
        F.col("event_ts_utc").isNull(),
        F.col("event_ts_utc"),
        F.col("ingest_date"),
        F.col("source_path"),
    ]


def normalize_pos_lines(
    raw: DataFrame, day_offset: timedelta = BUSINESS_DAY_OFFSET
) -> DataFrame:
    """Normalize raw POS rows, keeping duplicates. The business date is the local sale date, not the ingestion date."""
    parsed = merge_pos_layouts(raw).withColumn("event_ts_utc", parse_time("event_ts"))
    return parsed.select(
        *LINE_KEY,
        "basket_id",
        "outlet_code",
        "channel",
        "sku_code",
        "qty",
        "uom",
        "loyalty_id",
        "unit_price",
        "discount_amount",
        "tax_amount",
        "payment_mode",
        "till_id",
        "cashier_id",
        "promo_code",
        "source_file",
        "event_ts_utc",
        to_business_time("event_ts_utc", day_offset).alias("event_ts_ist"),
        business_date("event_ts_utc", day_offset).alias("business_date"),
        "ingest_date",
        "source_path",
    )


def stg_pos_transactions(
    raw: DataFrame, day_offset: timedelta = BUSINESS_DAY_OFFSET, wide: bool = False
) -> DataFrame:
    """Normalize and deduplicate POS rows, returning one row per transaction line.

    The collector has at-least-once delivery and duplicates can arrive months apart, so deduplication spans all dates.
    Set ``wide`` when writing all columns: lines without duplicates are not shuffled.
    """
    return dedup_by_key(
        normalize_pos_lines(raw, day_offset),
        LINE_KEY,
        pos_dedup_order(),
        "ingest_date" if wide else None,
    )


def normalize_readings(
    raw: DataFrame,
    firmware_clock_skew: Mapping[str, timedelta] = FIRMWARE_CLOCK_SKEW,
    vendor_units: Mapping[str, str] = VENDOR_UNITS,
) -> DataFrame:
    """Normalize raw readings to skew-corrected UTC timestamps and Celsius temperatures, keeping duplicates."""
    return raw.select(
        "device_id",
        "telemetry_vendor",
        "firmware_version",
        "vehicle_registration",
        "route_code",
        "warehouse_code",
        "gateway_id",
        correct_clock_skew(
            parse_time("reading_ts"), "firmware_version", firmware_clock_skew
        ).alias("reading_ts_utc"),
        resolve_unit("temp_unit", "telemetry_vendor", vendor_units).alias(
            "temp_unit_resolved"
        ),
        "temp_value",
        "humidity_pct",
        "door_open_flag",
        "battery_pct",
        "gps_lat",
        "gps_lon",
        F.col("dt").alias("source_dt"),
        "source_path",
    ).withColumn("temp_c", to_celsius("temp_value", "temp_unit_resolved"))


def stg_reefer_telemetry(raw: DataFrame, wide: bool = False) -> DataFrame:
    """Normalize readings and deduplicate within each file. The feed has no key, so all columns are compared."""
    return dedup_exact(normalize_readings(raw), "source_dt" if wide else None)


def telemetry_dedup_across_files(raw: DataFrame) -> DataFrame:
    """Normalize readings and deduplicate across all files and ingestion dates, rather than only within each file."""
    return dedup_across_deliveries(normalize_readings(raw), "source_dt", "source_path")


def stg_wms_scan_events(raw: DataFrame) -> DataFrame:
    """Parse scan timestamps. Handheld scanners report site-local time, so no time zone conversion is applied."""
    return raw.withColumn("event_ts_ist", parse_time("event_ts")).select(
        *raw.drop("event_ts", "dt", "source_path").columns,
        "event_ts_ist",
        to_calendar_date("event_ts_ist").alias("event_date"),
        F.col("dt").alias("source_dt"),
        "source_path",
    )
