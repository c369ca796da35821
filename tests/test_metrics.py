"""Test metrics and reconciliation against hand-computed results, including non-default parameters."""

from datetime import timedelta

import pytest

from larder.finance import queries as finance
from larder.metrics import cold_chain, queries, sales
from larder.models.catalog import derive_model
from tests.comparing import values
from tests.records import (
    parse_ts,
    day,
    make_order_change,
    outlet,
    make_reading,
    sale,
    make_scan,
)


def test_date_range_includes_start_and_end_dates(spark, tables):
    raw = tables(
        pos_transactions=[sale(f"T{i}", f"2024-05-0{i} 10:00") for i in range(1, 5)]
    )
    sales_df = queries.gross_sales_by_channel(
        spark, raw.root, day("2024-05-02"), day("2024-05-03")
    )
    assert values(sales_df) == [
        (None, day("2024-05-02"), 10.0, 1, 1),
        (None, day("2024-05-03"), 10.0, 1, 1),
    ]
    with pytest.raises(ValueError, match="after its end"):
        queries.gross_sales_by_channel(
            spark, raw.root, day("2024-05-03"), day("2024-05-02")
        )


def test_excursion_rate_excludes_null_readings_and_by_default_the_end_date(tables):
    march_readings = [
        make_reading(f"2025-03-10 0{hour}:00", value)
        for hour, value in enumerate([1.0, 2.0, 8.0, 9.0, None])
    ]
    fact_df = derive_model(
        tables(
            reefer_telemetry=[*march_readings, make_reading("2025-03-31 09:00", 9.0)]
        ),
        "fact_cold_chain_reading",
    )

    def compute_rate(**options):
        result_df = cold_chain.cold_chain_excursion_rate(
            fact_df, day("2025-03-01"), day("2025-03-31"), **options
        )
        return values(
            result_df,
            "readings",
            "excursion_readings",
            "excursion_pct",
            "below_band_pct",
        )

    assert compute_rate() == [(4, 1, 25.0, 25.0)]
    assert compute_rate(whole_end_day=True) == [(5, 2, 40.0, 20.0)]


def test_trip_breach_rate_respects_session_gap_and_temperature_limit(spark, tables):
    temps_by_time = {
        "08:00": 5.0,
        "09:00": None,
        "10:00": 9.0,
        "11:01": 7.0,
        "20:00": None,
    }
    raw = tables(
        reefer_telemetry=[
            make_reading(f"2025-08-01 {time}", value)
            for time, value in temps_by_time.items()
        ]
    )

    def count_trips(**options):
        return values(
            queries.trip_breach_rate(spark, raw.root, **options),
            "trips",
            "breached_trips",
        )

    assert count_trips() == [(2, 1)]
    assert count_trips(pause=timedelta(minutes=59), limit=6.0) == [(3, 2)]


def test_cycle_time_proxy_truncates_medians_to_the_minute(spark, tables):
    events = [
        ("RECEIVE", "10:00:58"),
        ("RECEIVE", "10:01:00"),
        ("DISPATCH", "10:01:00"),
    ]
    scans = [make_scan(event_type, f"2025-08-01 {time}") for event_type, time in events]
    raw = tables(wms_scan_events=[*scans, make_scan("RECEIVE", "2025-08-02 10:00")])
    assert values(queries.warehouse_cycle_time_proxy(spark, raw.root)) == [
        (None, 1, 1.0)
    ]


def test_job_stitching_links_scans_by_order_and_pallet_load_within_a_warehouse(
    spark, tables
):
    links = [
        ("a", "P1", None),
        ("b", "P1", "R1"),
        ("c", "P2", "R1"),
        ("d", "P2", "R2"),
        ("e", None, "R2"),
    ]
    scans = [
        make_scan(
            "PICK", "2025-08-01", scan_id=scan_id, pallet_id=pallet, order_number=order
        )
        for scan_id, pallet, order in links
    ]
    other_warehouse_scan = make_scan(
        "PICK", "2025-08-01", scan_id="f", warehouse_code="W2", order_number="R1"
    )
    null_warehouse_scans = [
        make_scan(
            "PICK",
            "2025-08-01",
            scan_id=scan_id,
            warehouse_code=None,
            order_number="R1",
        )
        for scan_id in "gh"
    ]
    jobs_df = queries.wms_job_stitching(
        spark,
        tables(
            wms_scan_events=[*scans, other_warehouse_scan, *null_warehouse_scans]
        ).root,
    )
    assert values(jobs_df, "job_id", "scans", "orders") == [
        ("a", 5, 2),
        ("f", 1, 1),
        ("g", 1, 1),
        ("h", 1, 1),
    ]


def test_first_channel_change_in_period_is_compared_with_prior_version(spark, tables):
    raw = tables(
        outlet_master=[
            outlet("I", "2025-01-05", 1, "GT"),
            outlet("U", "2025-02-10", 2, "MT"),
        ]
    )
    changes_df = queries.channel_reclassification_history(
        spark, raw.root, day("2025-02-01"), day("2025-02-28")
    )
    assert values(changes_df) == [("O1", "GT", "MT", parse_ts("2025-02-10"), True)]


def test_service_level_excludes_orders_not_yet_due(spark, tables):
    def make_order(order_number, due_date, status, updated_at):
        return make_order_change(
            order_number,
            time=updated_at,
            order_date="2025-08-20",
            requested_delivery_date=due_date,
            order_status=status,
        )

    raw = tables(
        sales_order_header=[
            make_order("on time", "2025-08-28", "DELIVERED", "2025-08-28 23:59"),
            make_order("late", "2025-08-28", "DELIVERED", "2025-08-29 00:00"),
            make_order("on the road", "2025-08-28", "DISPATCHED", "2025-08-27"),
            make_order_change(
                "not due", order_date="2025-08-30", requested_delivery_date="2025-08-29"
            ),
        ]
    )
    assert values(queries.service_level(spark, raw.root)) == [(3, 1, 1, 1, 33.33)]
    assert values(queries.service_level(spark, tables().root)) == [(0, 0, 0, 0, None)]


def test_fiscal_quarter_is_complete_only_after_its_last_day(spark, awkward_dir):
    def get_last_quarter(as_of):
        return set(
            values(
                queries.sales_last_fiscal_quarter(spark, awkward_dir, day(as_of)),
                "fiscal_quarter",
            )
        )

    assert (get_last_quarter("2025-12-31"), get_last_quarter("2026-01-01")) == (
        {"Q2"},
        {"Q3"},
    )


def test_units_last_month_always_returns_a_total_row(tables):
    fact_df = derive_model(
        tables(pos_transactions=[sale("T", "2025-12-31 10:00", quantity=4)]),
        "fact_sales",
    )
    assert values(sales.units_last_month(fact_df, day("2026-01-01"), by=())) == [
        (day("2025-12-01"), "total", 4, 0)
    ]
    assert values(sales.units_last_month(fact_df, day("2026-02-01"), by=())) == [
        (day("2026-01-01"), "total", None, 0)
    ]


def test_finance_gap_bridge_attributes_variance_to_each_cause(spark, tables):
    late_sale = sale("T", "2025-01-07 10:00", "2025-01-08")
    raw = tables(
        pos_transactions=[late_sale, late_sale],
        outlet_master=[outlet("I", "2024-01-01", 1, "MT")],
        legacy_finance_weekly_report=[
            {"week_ending": day("2025-01-08"), "channel": "GT", "gross_sales_inr": 15.0}
        ],
    )
    assert values(finance.finance_gap_bridge(spark, raw.root)) == [
        (day("2025-01-01"), "GT", None, None, 0.0, 10.0, -10.0, 0.0),
        (day("2025-01-01"), "MT", None, None, 0.0, 0.0, 10.0, 10.0),
        (day("2025-01-08"), "GT", 15.0, 5.0, -10.0, -10.0, 0.0, 0.0),
    ]


def test_reconciliation_is_idempotent_and_handles_zero_amount_and_constant_series(
    spark, tables, warehouse
):
    legacy_sales = {"2025-01-01": 200.0, "2025-01-08": 0.0}
    raw = tables(
        pos_transactions=[sale(week, week, unit_price=250.0) for week in legacy_sales],
        legacy_finance_weekly_report=[
            {"week_ending": day(week), "channel": "GT", "gross_sales_inr": amount}
            for week, amount in legacy_sales.items()
        ],
    )
    for _ in range(2):
        summary_df = finance.finance_reconciliation(
            spark, raw.root, warehouse.location.path
        )
        assert values(summary_df) == [(2, 25.0, 25.0, 25.0, None)]
    assert values(warehouse.read("reconciliation.legacy_comparison"), "pct_diff") == [
        25.0,
        None,
    ]


def test_source_comparability_preserves_precision(spark, tables):
    orders = [
        make_order_change("R1", source_system="ERP_WEB", order_value_gross=4e-07),
        make_order_change("R2", source_system="SFA_MOBILE", order_value_gross=8e-07),
    ]
    result_df = queries.order_source_comparability(
        spark, tables(sales_order_header=orders).root
    )
    assert values(result_df, "mean_value") == pytest.approx(
        [4e-07, 8e-07], rel=1e-9, abs=0
    )
    assert values(result_df, "value_ratio") == pytest.approx([0.5, 2.0])
