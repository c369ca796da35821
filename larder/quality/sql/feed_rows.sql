-- Every raw row of the six feeds, with its arrival day and the day of its event.
SELECT 'pos_transactions' AS feed, ingest_date AS day,
    (try_strptime(event_ts, '%Y-%m-%dT%H:%M:%SZ') + to_minutes(330))::DATE AS event_day
FROM pos_transactions
UNION ALL SELECT 'reefer_telemetry', source_dt, reading_ts_utc::DATE FROM repaired_readings
UNION ALL SELECT 'wms_scan_events', source_dt, event_date FROM stg_wms_scan_events
UNION ALL SELECT 'outlet_master', extract_date, left(__op_ts, 10)::DATE FROM outlet_master
UNION ALL SELECT 'product_master', extract_date, left(__op_ts, 10)::DATE FROM product_master
UNION ALL SELECT 'sales_order_header', extract_date, left(__op_ts, 10)::DATE FROM sales_order_header
