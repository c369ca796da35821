"""Test the warehouse models against hand-computed results."""

from larder.models.catalog import derive_model
from larder.models.staging import telemetry_dedup_across_files
from tests.comparing import values
from tests.records import (
    parse_ts,
    day,
    make_order_change,
    outlet,
    make_product_change,
    make_reading,
    sale,
    make_scan,
)


def test_pos_dedup_keeps_earliest_event_time_then_earliest_ingestion(tables):
    raw = tables(
        pos_transactions=[
            sale("by time", "2025-08-01 10:00", promo_code="lost"),
            sale("by time", "2025-08-01 09:00", "2025-10-05", promo_code="kept"),
            sale(
                "by day", "2025-08-01 10:00", "2025-08-03", file="a", promo_code="lost"
            ),
            sale(
                "by day", "2025-08-01 10:00", "2025-08-02", file="b", promo_code="kept"
            ),
            sale("by file", "2025-08-01 10:00", file="b", promo_code="lost"),
            sale("by file", "2025-08-01 10:00", file="a", promo_code="kept"),
            sale("timeless", "N/A", "2025-08-01", promo_code="lost"),
            sale("timeless", "2025-08-09 10:00", promo_code="kept"),
        ]
    )
    assert (
        values(derive_model(raw, "stg_pos_transactions"), "promo_code") == ["kept"] * 4
    )


def test_business_date_comes_from_event_time_in_both_pos_schemas(tables):
    raw = tables(
        pos_transactions=[
            sale("old", "2025-09-29 18:30", "2025-09-30", quantity=3),
            sale("new", "2025-09-29 18:29", "2025-10-02", quantity=4),
        ]
    )
    assert values(
        derive_model(raw, "stg_pos_transactions"),
        "qty",
        "event_ts_ist",
        "business_date",
    ) == [
        (3, parse_ts("2025-09-30 00:00"), day("2025-09-30")),
        (4, parse_ts("2025-09-29 23:59"), day("2025-09-29")),
    ]


def test_readings_are_deduplicated_per_file_or_optionally_across_files(tables):
    original = make_reading("2025-08-01 10:00", None, file="z")
    duplicate = make_reading("2025-08-01 10:00", None, "2025-08-03")
    raw = tables(
        reefer_telemetry=[
            duplicate,
            original,
            original,
            {**original, "temp_unit": None},
        ]
    )
    assert derive_model(raw, "stg_reefer_telemetry").count() == 2
    deduped_df = telemetry_dedup_across_files(raw.read("reefer_telemetry"))
    assert values(deduped_df, "source_dt", "source_path", "copies", "files") == [
        (original["dt"], original["source_path"], 4, 2)
    ]


def test_delete_with_same_timestamp_as_insert_is_applied_by_sequence(tables):
    raw = tables(
        sales_order_header=[
            make_order_change("deleted", "I", "2025-08-01 00:00", 1),
            make_order_change("deleted", "U", "2025-08-01 06:00", 2),
            make_order_change("deleted", "D", "2025-08-01 00:00", 99),
            make_order_change("revived", "D", seq=1),
            make_order_change(
                "revived",
                "I",
                seq=2,
                source_system="PARTNER_API",
                order_value_gross=108.5,
            ),
        ]
    )
    current_orders = values(
        derive_model(raw, "orders_current"),
        "order_number",
        "partner_api_freight_flag",
        "order_value_gross",
    )
    assert current_orders == [("revived", True, 108.5)]


def test_sales_join_dimensions_on_utc_not_local_time(tables):
    raw = tables(
        pos_transactions=[sale("T", "2025-10-02 10:00", quantity=2, uom="CS")],
        outlet_master=[
            outlet("I", "2025-01-01", 1, "MT"),
            outlet("U", "2025-10-02 12:00", 2, "ECOM"),
        ],
        product_master=[
            make_product_change("I", "2025-01-01", 1, 12),
            make_product_change("U", "2025-10-02 12:00", 2, 24),
        ],
    )
    assert values(
        derive_model(raw, "fact_sales"), "channel_pos", "channel_master", "qty_eaches"
    ) == [("GT", "MT", 24)]


def test_facts_keep_rows_without_a_dimension_match(tables):
    raw = tables(
        pos_transactions=[sale("T", "2025-10-02 10:00", uom="CS")],
        reefer_telemetry=[make_reading("2025-08-01 10:00", 9.0)],
        wms_scan_events=[make_scan("PICK", "2025-08-01 23:30")],
    )
    assert values(
        derive_model(raw, "fact_sales"), "channel_master", "qty", "qty_eaches"
    ) == [(None, 1, None)]
    assert values(
        derive_model(raw, "fact_cold_chain_reading"), "warehouse_name", "above_band"
    ) == [(None, True)]
    assert values(
        derive_model(raw, "fact_wms_scan_event"), "warehouse_name", "event_date"
    ) == [(None, day("2025-08-01"))]
