"""Entry points for the data quality checks, one function per check.

``data_dir`` is a landing zone or a directory of raw tables. The checks on staging and dimension tables, from
:func:`unmatched_sale_lines` onward, also accept a built warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.conventions import POS_LAYOUT_CHANGE
from larder.models.access import open_models
from larder.models.staging import LINE_KEY
from larder.operators import gaps
from larder.operators.frames import union_with_label
from larder.quality import (
    change_logs,
    completeness,
    devices,
    investigation,
    manifest,
    profiles,
    quarantine,
    unmatched,
)
from larder.quality.validation import KNOWN_OUTAGE, GatewayProbe, validate_raw_feeds
from larder.sources.raw import open_raw
from larder.sources.schemas import (
    CASE_SIZES,
    PARTITION_COLUMNS,
    EVENT_FEEDS,
    MANIFEST,
    POS,
    PRODUCT_LOG,
    TELEMETRY,
)
from larder.sources.screening import validate_files
from larder.sources.warehouse import Warehouse


def raw_feed_validation(
    spark: SparkSession,
    data_dir: str,
    drift_date: date = POS_LAYOUT_CHANGE,
    probe: GatewayProbe = KNOWN_OUTAGE,
) -> DataFrame:
    """Run all pre-build checks on the raw feeds."""
    return validate_raw_feeds(open_raw(spark, data_dir), drift_date, probe)


def manifest_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each event feed's stored row count against the manifest total."""
    raw = open_raw(spark, data_dir)
    return manifest.reconcile_feed_totals(
        validate_files(raw, EVENT_FEEDS).files, raw.read(MANIFEST)
    )


def schema_drift_profile(
    spark: SparkSession, data_dir: str, drift_date: date = POS_LAYOUT_CHANGE
) -> DataFrame:
    """Count POS rows before and after the schema change."""
    return profiles.schema_drift_profile(
        open_raw(spark, data_dir).read(POS), "ingest_date", drift_date
    )


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of POS rows that are redelivered duplicates."""
    return profiles.duplicate_profile(open_raw(spark, data_dir).read(POS), LINE_KEY)


def null_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each vendor's readings that have a null temperature unit."""
    return profiles.null_rate_by_group(
        open_raw(spark, data_dir).read(TELEMETRY), "temp_unit", "telemetry_vendor"
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products missing from the manually maintained case size lookup."""
    raw = open_raw(spark, data_dir)
    return profiles.lookup_coverage(
        raw.read(PRODUCT_LOG), raw.read(CASE_SIZES), "sku_code"
    )


def feed_schema_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each event feed column was first and last populated, including undeclared columns."""
    raw = open_raw(spark, data_dir)
    lifetimes_by_feed = {
        feed: profiles.profile_column_lifetimes(
            raw.read_as_found(feed).drop("source_path"), PARTITION_COLUMNS[feed]
        )
        for feed in EVENT_FEEDS
    }
    return union_with_label("feed", lifetimes_by_feed)


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival lag for each feed."""
    return profiles.profile_arrival_lag(open_raw(spark, data_dir))


def feed_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report manifest mismatches, gateway gaps and the date range of each change log."""
    return completeness.build_completeness_report(open_raw(spark, data_dir))


def feed_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar days on which a feed has no rows."""
    return completeness.find_missing_days(open_raw(spark, data_dir))


def partition_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and date range of each change log's extract partitions."""
    return completeness.partition_presence(open_raw(spark, data_dir))


def entity_day_gaps(
    spark: SparkSession, data_dir: str, full_calendar: bool = False
) -> DataFrame:
    """Return the days on which a telemetry gateway sent no readings."""
    return gaps.entity_day_gaps(
        open_raw(spark, data_dir).read(TELEMETRY), "gateway_id", "dt", full_calendar
    )


def gateway_low_volume_days(
    spark: SparkSession,
    data_dir: str,
    look_back_days: int = completeness.LOOKBACK_DAYS,
    share: float = completeness.LOW_VOLUME_RATIO,
) -> DataFrame:
    """Return the days on which a gateway sent less than ``share`` of its trailing median volume."""
    daily_counts_df = completeness.count_gateway_daily_readings(
        open_raw(spark, data_dir).read(TELEMETRY)
    )
    return completeness.find_gateway_low_volume_days(
        daily_counts_df, look_back_days, share
    )


def pos_contract_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the POS feed into accepted and quarantine tables, and return the quarantined lines."""
    return quarantine.quarantine_pos(
        open_raw(spark, data_dir).read(POS), Warehouse(spark, warehouse_dir)
    )


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late records, timestamp ties and reinserted keys in each change log."""
    return change_logs.change_log_audit(open_raw(spark, data_dir))


def firmware_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which firmware versions have clocks that run ahead, before and after skew correction."""
    return devices.firmware_clock_audit(open_raw(spark, data_dir).read(TELEMETRY))


def temp_unit_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unit inferred from each temperature value with the vendor's default unit."""
    return devices.temp_unit_inference(open_raw(spark, data_dir).read(TELEMETRY))


def unmatched_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale line with no matching outlet or product version, along with the reason."""
    models = open_models(spark, data_dir)
    return unmatched.find_unmatched_sale_lines(
        models.read("stg_pos_transactions"),
        outlet=models.read("dim_outlet"),
        product=models.read("dim_product"),
    )


def outlet_miss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale lines with no matching outlet version, by reason."""
    models = open_models(spark, data_dir)
    return unmatched.count_misses_by_reason(
        models.read("stg_pos_transactions"), outlet=models.read("dim_outlet")
    )


def product_miss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale lines with no matching product version, by reason."""
    models = open_models(spark, data_dir)
    return unmatched.count_misses_by_reason(
        models.read("stg_pos_transactions"), product=models.read("dim_product")
    )


def excursion_naive_vs_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the excursion rate with and without Fahrenheit conversion."""
    return investigation.excursion_naive_vs_normalized(
        open_models(spark, data_dir).read("stg_reefer_telemetry")
    )


def excursion_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's excursion rate with and without Fahrenheit conversion."""
    return investigation.excursion_by_vendor(
        open_models(spark, data_dir).read("stg_reefer_telemetry")
    )


def event_linkage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dispatch scans that follow a receive scan of the same pallet at the same site."""
    return investigation.event_linkage_check(
        open_models(spark, data_dir).read("stg_wms_scan_events")
    )


def gross_sales_formula_check(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the most frequent discount rates, to confirm that revenue is based on the quantity as sold."""
    return investigation.get_top_discount_rates(
        open_models(spark, data_dir).read("stg_pos_transactions"), k
    )


def data_quality_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three warehouse diagnostics, building the warehouse first if ``data_dir`` contains raw input."""
    return investigation.investigate_data_quality(
        open_models(spark, data_dir).in_warehouse(investigation.INVESTIGATED_TABLES)
    )
