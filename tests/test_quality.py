"""Tests for data quality checks, using hand-computed cases and corrupt input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from larder.quality import queries
from larder.quality.quarantine import ACCEPTED_TABLE, QUARANTINE_TABLE
from larder.quality.validation import GatewayProbe
from larder.sources.raw import TableFolder
from larder.sources.schemas import POS, TELEMETRY
from tests.comparing import assert_matches, values
from tests.records import (
    day,
    write_landing_files,
    outlet,
    make_reading,
    sale,
    make_scan,
    truncate,
)


def test_validation_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="Raw input is absent.*pos_transactions"
    ):
        queries.raw_feed_validation(spark, str(tmp_path))


def test_validation_accepts_custom_drift_date_and_probe(spark, tables):
    raw = tables(
        pos_transactions=[sale("A", "2025-08-01"), sale("B", "2025-08-02")],
        reefer_telemetry=[
            make_reading("2025-08-01", 5.0),
            make_reading("2025-08-01", 5.0, gateway_id="G2"),
        ],
    )
    probe = GatewayProbe("G2", day("2025-08-01"), day("2025-08-02"))
    checks = values(
        queries.raw_feed_validation(spark, raw.root, day("2025-08-02"), probe)
    )
    assert ("pre_drift", None, 2, 1, 50.0, None) in checks
    assert ("gateway_volume", "2025-08-01", 2, 1, 50.0, None) in checks


def test_unreadable_feed_is_reported_without_stopping_other_checks(spark, tables):
    raw = tables(
        pos_transactions=[sale("A", "2025-08-01")],
        reefer_telemetry=[make_reading("2025-08-01", 5.0)],
        expected_partitions=[
            {"feed": POS, "partition_dir": "ingest_date=2025-08-02", "row_count": 1}
        ],
    )
    truncate(Path(raw.location(TELEMETRY).path))
    checks_df = queries.raw_feed_validation(spark, raw.root).where(
        "check_name = 'manifest'"
    )
    assert values(checks_df, "subject", "status") == [
        (POS, "OK"),
        (TELEMETRY, "FAIL"),
        ("wms_scan_events", "OK"),
    ]
    findings_df = queries.feed_completeness_report(spark, raw.root).where(
        "finding <> 'PRESENCE'"
    )
    assert values(findings_df, "finding", "feed") == [
        ("MISSING", POS),
        ("UNEXPECTED", POS),
        ("UNREADABLE", TELEMETRY),
    ]


def test_schema_drift_profile_reports_undeclared_column(spark, landing):
    write_landing_files(
        landing,
        reefer_telemetry=[make_reading("2025-08-01", 5.0)],
        wms_scan_events=[make_scan("PICK", "2025-08-01")],
    )
    _, latest_file = write_landing_files(
        landing, pos_transactions=[sale("A", "2025-09-30"), sale("B", "2025-10-01")]
    )
    pq.write_table(
        pq.ParquetFile(latest_file).read().append_column("coupon", [["x"]]), latest_file
    )
    profile_df = queries.feed_schema_drift_profile(spark, landing.root)
    assert values(profile_df.where("appeared"), "column_name") == [
        "coupon",
        "quantity_units",
    ]
    assert values(profile_df.where("vanished"), "column_name") == ["qty"]


def test_unmatched_lines_get_first_applicable_reason(spark, tables):
    cdc_events = [
        ("I", "2025-01-01"),
        ("D", "2025-03-01"),
        ("U", "2025-04-01"),
        ("D", "2025-05-01"),
    ]
    raw = tables(
        outlet_master=[
            outlet(op, time, seq) for seq, (op, time) in enumerate(cdc_events)
        ],
        pos_transactions=[
            sale("matched", "2025-01-01"),
            sale("never_in_dim", None, "2025-01-01", outlet_code="O2"),
            sale("no_time", None, "2025-01-01"),
            sale("before_first_version", "2024-12-31 23:59:59"),
            sale("in_gap", "2025-03-01"),
            sale("after_last_version", "2025-05-01"),
        ],
    )
    unmatched_rows = values(
        queries.unmatched_sale_lines(spark, raw.root).where("master = 'outlet'"),
        "txn_id",
        "reason",
    )
    assert len(unmatched_rows) == 5
    assert all(txn_id == reason for txn_id, reason in unmatched_rows)


def test_scans_with_same_timestamp_or_null_pallet_are_not_linked(spark, tables):
    raw = tables(
        wms_scan_events=[
            make_scan("RECEIVE", "2025-08-01 10:00"),
            make_scan("DISPATCH", "2025-08-01 10:00"),
            make_scan("DISPATCH", "2025-08-01 10:00:01"),
            make_scan("RECEIVE", "2025-08-01 09:00", pallet_id=None),
            make_scan("DISPATCH", "2025-08-01 11:00", pallet_id=None),
        ]
    )
    assert values(queries.event_linkage_check(spark, raw.root)) == [(3, 1)]


def test_low_volume_check_respects_lookback_window_and_threshold(spark, tables):
    daily_counts = {"01": 4, "02": 6, "04": 3}
    rows = [
        make_reading(f"2025-08-{date}", 5.0)
        for date, count in daily_counts.items()
        for _ in range(count)
    ]
    raw = tables(reefer_telemetry=rows)
    assert (
        values(queries.gateway_low_volume_days(spark, raw.root, look_back_days=4)) == []
    )
    low_volume_df = queries.gateway_low_volume_days(
        spark, raw.root, look_back_days=4, share=0.7
    )
    assert values(low_volume_df) == [("G1", day("2025-08-04"), 3, 5.0)]


def test_quarantine_preserves_all_rows_unchanged(spark, awkward_dir, warehouse):
    queries.pos_contract_quarantine(spark, awkward_dir, warehouse.location.path)
    stored_df = warehouse.read(ACCEPTED_TABLE).unionByName(
        warehouse.read(QUARANTINE_TABLE).drop("reasons")
    )
    assert_matches(stored_df, TableFolder(spark, awkward_dir).read(POS))


def test_schema_drift_profile_includes_columns_of_empty_feed(spark, tables):
    profile_df = queries.feed_schema_drift_profile(spark, tables().root).where(
        "column_name = 'txn_id'"
    )
    assert values(profile_df) == [(POS, "txn_id", 0, 0, None, None, 0, False, False)]
