"""Pre-build validation of the raw feeds. Review these results before relying on a build."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from larder.conventions import POS_LAYOUT_CHANGE
from larder.functions.amounts import percent
from larder.models.staging import LINE_KEY
from larder.operators.frames import union_with_label
from larder.quality import profiles
from larder.quality.manifest import reconcile_feed_totals
from larder.sources.raw import RawData
from larder.sources.schemas import (
    CASE_SIZES,
    EVENT_FEEDS,
    MANIFEST,
    POS,
    PRODUCT_LOG,
    TELEMETRY,
)
from larder.sources.screening import validate_files


@dataclass(frozen=True)
class GatewayProbe:
    """A gateway and date range for checking daily volume around a suspected outage."""

    gateway_id: str = "GW-017"
    start: date = date(2026, 2, 9)
    end: date = date(2026, 2, 14)


KNOWN_OUTAGE = GatewayProbe()


def validate_raw_feeds(
    raw: RawData,
    drift_date: date = POS_LAYOUT_CHANGE,
    probe: GatewayProbe = KNOWN_OUTAGE,
) -> DataFrame:
    """Run the raw feed checks and return one row per check and subject, with ``found`` and ``total`` counts.

    'manifest' reconciles each event feed's readable rows against the expected count and is the only check with a
    ``status``. The others measure known issues: POS rows in the old schema ('pre_drift'), duplicate POS rows
    ('duplicates'), the probed gateway's daily volume ('gateway_volume'), readings without a unit per vendor
    ('null_unit'), products without a case size ('missing_conversion'), and distinct products in the case size
    lookup ('conversion_rows').

    An event feed that is missing or has unreadable files fails its manifest check, and all checks continue on
    the readable data. Validation aborts only if every event feed is missing or a lookup is missing.
    """
    has_feeds = any(raw.location(feed).exists() for feed in EVENT_FEEDS)
    raw.require([MANIFEST, CASE_SIZES] if has_feeds else EVENT_FEEDS)
    file_validation = validate_files(raw, [*EVENT_FEEDS, PRODUCT_LOG])
    pos_df, telemetry_df, products_df = (
        file_validation.raw.read(feed) for feed in (POS, TELEMETRY, PRODUCT_LOG)
    )

    totals_df = reconcile_feed_totals(file_validation.files, raw.read(MANIFEST))
    drift_df = profiles.schema_drift_profile(pos_df, "ingest_date", drift_date)
    duplicates_df = profiles.duplicate_profile(pos_df, LINE_KEY)
    volume_df = profiles.entity_daily_volume(
        telemetry_df, "gateway_id", probe.gateway_id, "dt", probe.start, probe.end
    )
    null_rates_df = profiles.null_rate_by_group(
        telemetry_df, "temp_unit", by="telemetry_vendor"
    )
    coverage_df = profiles.lookup_coverage(
        products_df, raw.read(CASE_SIZES), "sku_code"
    )
    checks = {
        "manifest": totals_df.selectExpr(
            "feed AS subject",
            "expected_rows AS total",
            "actual_rows AS found",
            "status",
        ),
        "pre_drift": drift_df.selectExpr(
            "sum(rows) AS total", "sum(rows) FILTER (WHERE pre_drift) AS found"
        ).fillna(0),
        "duplicates": duplicates_df.selectExpr(
            "total_rows AS total", "duplicate_rows AS found"
        ),
        "gateway_volume": volume_df.selectExpr(
            "string(dt) AS subject", "feed_readings AS total", "readings AS found"
        ),
        "null_unit": null_rates_df.selectExpr(
            "telemetry_vendor AS subject", "rows AS total", "null_rows AS found"
        ),
        "missing_conversion": coverage_df.selectExpr(
            "master_keys AS total", "missing_keys AS found"
        ),
        "conversion_rows": coverage_df.selectExpr(
            "lookup_rows AS total", "lookup_keys AS found"
        ),
    }
    return union_with_label("check_name", checks).select(
        "check_name",
        "subject",
        "total",
        "found",
        percent("found", "total").alias("pct"),
        "status",
    )
