"""Names and schemas of the raw inputs.

Every read uses an explicit schema, so no job has to open files to infer one. Columns missing from
a file, as happens with both POS schema versions, are read as null.
"""

POS = "pos_transactions"
TELEMETRY = "reefer_telemetry"
SCANS = "wms_scan_events"
OUTLET_LOG = "outlet_master"
PRODUCT_LOG = "product_master"
ORDER_LOG = "sales_order_header"

CALENDAR = "fiscal_calendar"
SITES = "warehouse_master"
CARRIERS = "carrier_master"
CASE_SIZES = "uom_conversion"
FINANCE_REPORT = "legacy_finance_weekly_report"
MANIFEST = "expected_partitions"

EVENT_FEEDS = (POS, TELEMETRY, SCANS)
CHANGE_LOGS = (OUTLET_LOG, PRODUCT_LOG, ORDER_LOG)
FEEDS = EVENT_FEEDS + CHANGE_LOGS

# Each feed's partition column, which holds the row's arrival date.
PARTITION_COLUMNS = {
    POS: "ingest_date",
    TELEMETRY: "dt",
    SCANS: "dt",
    **dict.fromkeys(CHANGE_LOGS, "extract_date"),
}

CHANGE_LOG_KEYS = {
    OUTLET_LOG: "outlet_code",
    PRODUCT_LOG: "sku_code",
    ORDER_LOG: "order_number",
}

_CDC_METADATA_SCHEMA = "__op string, __op_ts string, __seq bigint"

SCHEMAS = {
    POS: """
        txn_id string, txn_line_no smallint, basket_id string, outlet_code string, channel string, sku_code string,
        event_ts string, qty int, quantity_units int, uom string, unit_price double, discount_amount double,
        tax_amount double, payment_mode string, till_id smallint, cashier_id string, promo_code string,
        loyalty_id string, source_file string, ingest_date date, source_path string
    """,
    TELEMETRY: """
        device_id string, telemetry_vendor string, firmware_version string, vehicle_registration string,
        route_code string, warehouse_code string, gateway_id string, reading_ts string, temp_value double,
        temp_unit string, humidity_pct double, door_open_flag tinyint, gps_lat double, gps_lon double,
        battery_pct double, dt date, source_path string
    """,
    SCANS: """
        scan_id string, warehouse_code string, event_type string, order_number string, sku_code string,
        batch_id string, qty_cases smallint, pallet_id string, dock_door tinyint, operator_id string,
        handheld_device string, event_ts string, dt date, source_path string
    """,
    OUTLET_LOG: f"""
        outlet_code string, {_CDC_METADATA_SCHEMA}, outlet_name string, channel string, outlet_format string,
        city string, route_code string, warehouse_code string, credit_limit double, credit_terms_days bigint,
        gst_number string, status string, extract_date date
    """,
    PRODUCT_LOG: f"""
        sku_code string, {_CDC_METADATA_SCHEMA}, product_name string, category string, brand string, case_pack bigint,
        mrp double, list_price double, gst_rate_pct double, shelf_life_days bigint, is_chilled bigint,
        status string, extract_date date
    """,
    ORDER_LOG: f"""
        order_number string, {_CDC_METADATA_SCHEMA}, outlet_code string, warehouse_code string, route_code string,
        order_date string, requested_delivery_date string, order_status string, line_count smallint,
        order_value_gross double, discount_amount double, tax_amount double, source_system string, extract_date date
    """,
    CALENDAR: """
        calendar_date date, fiscal_year string, fiscal_quarter string, fiscal_month_no bigint, iso_week bigint,
        day_of_week string, is_weekend bigint
    """,
    SITES: """
        warehouse_code string, warehouse_name string, city string, region_name string, timezone string,
        chilled_capacity_pallets bigint
    """,
    CARRIERS: "carrier_id string, carrier_name string, transport_mode string, sla_hours bigint, rate_per_km double",
    CASE_SIZES: "sku_code string, eaches_per_case bigint, base_uom string, case_uom string",
    FINANCE_REPORT: """
        week_ending date, channel string, gross_sales_inr double, units_sold bigint, basket_count bigint,
        prepared_by string, note string
    """,
    MANIFEST: "feed string, partition_dir string, file_count bigint, row_count bigint, byte_count bigint",
}

# Maps alternative CSV headers in lookup files to their canonical column names.
HEADER_ALIASES = {
    "mode": "transport_mode",
    "partition": "partition_dir",
    "bytes": "byte_count",
}
