"""Tests for the values and column types of metrics and data quality checks on hand-computed boundary cases."""

import pytest

from larder.metrics import queries as metrics
from larder.quality import queries as quality
from tests.comparing import values
from tests.records import (
    day,
    make_order_change,
    outlet,
    make_product_change,
    make_reading,
    sale,
    make_scan,
    write_tables,
)

FIRST = day("2025-10-01")
SECOND = day("2025-10-02")


def assert_result(df, expected_types, expected_rows):
    assert " ".join(dtype for _, dtype in df.dtypes) == expected_types
    assert values(df) == expected_rows


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write tables where the outlet channel (GT to MT) and case pack (12 to 24) change exactly as the second business day starts."""
    before_midnight = "2025-10-01 18:29:59"
    midnight = "2025-10-01 18:30:00"
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        pos_transactions=[
            sale(
                "A",
                before_midnight,
                basket_id="K1",
                uom="CS",
                quantity=2,
                discount_amount=2.0,
            ),
            sale(
                "A",
                before_midnight,
                "2025-10-09",
                basket_id="K9",
                uom="CS",
                quantity=2,
                unit_price=99.0,
            ),
            sale("B", midnight, basket_id="K1", uom="CS", discount_amount=1.0),
            sale("C", midnight, basket_id="K1", quantity=-3, file="b"),
            sale(
                "D", midnight, quantity=0, discount_amount=1.0, channel="MT", file="b"
            ),
            sale("E", "N/A", "2025-10-01", channel=None, discount_amount=0.0),
        ],
        outlet_master=[
            outlet("I", "2025-01-01", 1, "GT"),
            outlet("U", midnight, 2, "MT"),
        ],
        product_master=[
            make_product_change("I", "2025-01-01", 1, 12),
            make_product_change("U", midnight, 2, 24),
        ],
    )


def test_basket_spanning_midnight_counts_on_both_days(spark, shop):
    assert_result(
        metrics.basket_count(spark, shop),
        "string date bigint",
        [("GT", FIRST, 1), ("MT", SECOND, 1)],
    )


def test_units_sold_uses_point_in_time_case_pack_and_subtracts_returns(spark, shop):
    assert_result(
        metrics.units_sold_eaches(spark, shop),
        "date bigint",
        [(FIRST, 2 * 12), (SECOND, 24 - 3)],
    )


def test_channel_comparison_is_null_safe(spark, shop):
    expected = [
        ("GT", "GT", True, 1, 20),
        ("GT", "MT", False, 2, -20),
        ("MT", "MT", True, 1, 0),
        (None, None, True, 1, 10),
    ]
    assert_result(
        metrics.channel_disagreement(spark, shop),
        "string string boolean bigint double",
        expected,
    )


def test_sales_figure_traces_to_source_files_of_deduplicated_lines(spark, shop):
    path_a, path_b = (
        f"pos_transactions/ingest_date=2025-10-01/{name}" for name in "ab"
    )
    expected = [
        (FIRST, "GT", path_a, 1, 20, 20, "A"),
        (SECOND, "MT", path_a, 1, 10, -20, "B"),
        (SECOND, "MT", path_b, 2, -30, -20, "C"),
        (None, None, path_a, 1, 10, 10, "E"),
    ]
    assert_result(
        metrics.sales_figure_trace(spark, shop),
        "date string string bigint double double string",
        expected,
    )


def test_restatement_attributes_historical_sales_to_current_channel(spark, shop):
    expected = [(FIRST, "GT", "MT", 1, 1, 20), (FIRST, "MT", "MT", 1, 3, -20)]
    result_df = metrics.sales_restated_by_current_outlet(spark, shop)
    assert_result(result_df, "date string string bigint bigint double", expected)


def test_discount_rate_uses_sold_quantity_and_is_null_for_zero_divisor(spark, shop):
    assert_result(
        quality.gross_sales_formula_check(spark, shop),
        "double bigint",
        [(0.1, 2), (None, 1)],
    )


def test_arrival_lag_includes_duplicates_and_can_be_negative(spark, shop):
    lags_df = (
        quality.feed_arrival_lag(spark, shop)
        .where("feed = 'pos_transactions'")
        .drop("feed")
    )
    assert_result(
        lags_df,
        "int bigint double",
        [(-1, 3, 60), (0, 1, 80), (8, 1, 100), (None, 1, None)],
    )


def test_order_values_exclude_deleted_orders_and_round_half_away_from_zero(
    spark, tables
):
    web_fields = {"source_system": "ERP_WEB"}
    changes = [
        make_order_change("R1", order_value_gross=2.0, **web_fields),
        make_order_change("R2", order_value_gross=3.0, **web_fields),
        make_order_change("R3", **web_fields),
        make_order_change("R4", order_value_gross=50.0, **web_fields),
        make_order_change("R4", "D", seq=2, order_value_gross=50.0, **web_fields),
        make_order_change("R5", order_value_gross=-0.5),
    ]
    result_df = metrics.order_value_by_source_system(
        spark, tables(sales_order_header=changes).root
    )
    assert_result(
        result_df,
        "string bigint double double",
        [("ERP_WEB", 3, 3, 5), (None, 1, -1, -1)],
    )


def test_order_is_on_time_through_due_date_and_counted_two_days_later(spark, tables):
    order_fields = {
        "outlet_code": "O1",
        "warehouse_code": "W1",
        "order_status": "DELIVERED",
    }
    changes = [
        make_order_change(
            "R1",
            time="2025-08-03 23:59:59",
            requested_delivery_date="2025-08-03",
            **order_fields,
        ),
        make_order_change(
            "R2",
            time="2025-08-04",
            requested_delivery_date="2025-08-03",
            **order_fields,
        ),
        make_order_change("R3", requested_delivery_date="2025-08-04", **order_fields),
        make_order_change("R4", order_date="2025-08-05"),
    ]
    outlets = [
        outlet("I", "2025-08-01", 1, "GT"),
        outlet("U", "2025-08-01 00:00:01", 2, "MT"),
    ]
    raw = tables(sales_order_header=changes, outlet_master=outlets)
    result_df = metrics.service_level_by_channel_warehouse(spark, raw.root)
    assert_result(
        result_df, "string string bigint bigint double", [("W1", "GT", 2, 1, 50)]
    )


def test_cycle_time_starts_at_latest_receive_strictly_before_dispatch(spark, tables):
    times_by_stage = {
        "RECEIVE": ["08:00", "09:00"],
        "DISPATCH": ["08:00", "09:00", "09:00:30"],
    }
    scans = [
        make_scan(stage, f"2025-08-01 {time}")
        for stage in times_by_stage
        for time in times_by_stage[stage]
    ]
    result_df = metrics.dock_to_dispatch_cycle_time(
        spark, tables(wms_scan_events=scans).root
    )
    assert_result(
        result_df, "string bigint bigint double", [("W1", 3, 2, (60 + 0.5) / 2)]
    )


def test_scan_is_missing_only_if_later_stage_was_scanned(spark, tables):
    stages = {
        "P1": ["RECEIVE", "RECEIVE", "PICK"],
        "P2": ["PUTAWAY"],
        "P3": ["RECEIVE"],
        None: ["DISPATCH"],
    }
    scans = [
        make_scan(stage, "2025-08-01", pallet_id=pallet)
        for pallet in stages
        for stage in stages[pallet]
    ]
    result_df = metrics.wms_missing_scan_rate(spark, tables(wms_scan_events=scans).root)
    expected = [("W1", "PUTAWAY", 1, 1, 100), ("W1", "RECEIVE", 2, 1, 50)]
    assert_result(result_df, "string string bigint bigint double", expected)


def test_snapshot_includes_changes_at_snapshot_timestamp(spark, tables):
    changes = [
        outlet("I", "2025-08-01", 1, credit_limit=5.5),
        outlet("U", "2025-08-01 00:00:01", 2, None),
        outlet("D", "2025-10-01", 3),
    ]
    result_df = metrics.outlet_monthly_snapshots(
        spark, tables(outlet_master=changes).root
    )
    expected = [(day("2025-08-01"), "GT", 1, 5.5), (day("2025-09-01"), None, 1, None)]
    assert_result(result_df, "date string bigint double", expected)


def test_change_log_audit_counts_late_tied_and_post_delete_records(spark, tables):
    changes = [
        outlet("I", "2025-08-01", 1),
        outlet("D", "2025-08-01", 3, arrived="2025-09-01"),
        outlet("U", "2025-08-02", 2),
        outlet("D", "2025-08-01", 4, outlet_code="O2"),
    ]
    expected = [
        ("outlet_master", 4, 2, 1, 1, 1, 1, 1, 1),
        ("product_master", *[0] * 8),
        ("sales_order_header", *[0] * 8),
    ]
    assert_result(
        quality.change_log_audit(spark, tables(outlet_master=changes).root),
        "string" + " bigint" * 8,
        expected,
    )


def test_clock_audit_flags_readings_at_or_after_end_of_arrival_day(spark, tables):
    times = ["01 23:59:59", "02 00:00:00", "02 06:59:59", "02 07:00:00"]
    readings = [
        make_reading(f"2025-08-{time}", 5.0, "2025-08-01", firmware_version="2.1.4")
        for time in times
    ]
    result_df = quality.firmware_clock_audit(
        spark, tables(reefer_telemetry=readings).root
    )
    assert_result(
        result_df,
        "string string" + " bigint" * 4,
        [("THERMLOG", "2.1.4", 4, 3, 7 * 3600, 1)],
    )


def test_missing_days_cover_date_range_of_all_feeds(spark, tables):
    manifest_entry = {
        "feed": "reefer_telemetry",
        "partition_dir": "dt=2025-08-02",
        "row_count": 4,
    }
    raw = tables(
        reefer_telemetry=[
            make_reading("2025-08-01", 5.0),
            make_reading("2025-08-03", 5.0),
        ],
        wms_scan_events=[make_scan("PICK", "2025-08-04")],
        expected_partitions=[manifest_entry, manifest_entry],
    )
    aug_1, aug_2, aug_3, aug_4 = (day(f"2025-08-0{i}") for i in range(1, 5))
    missing_df = (
        quality.feed_missing_days(spark, raw.root)
        .where("feed = 'reefer_telemetry'")
        .drop("feed")
    )
    assert_result(
        missing_df,
        "date bigint date date",
        [(aug_2, 8, aug_1, aug_3), (aug_4, None, aug_3, None)],
    )
