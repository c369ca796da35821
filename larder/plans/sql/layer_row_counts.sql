-- The rows of all twelve tables.
SELECT 'staging' AS layer, 'stg_pos_transactions' AS table_name, count(*) AS row_count FROM stg_pos_transactions
UNION ALL SELECT 'staging', 'stg_reefer_telemetry', count(*) FROM stg_reefer_telemetry
UNION ALL SELECT 'staging', 'stg_wms_scan_events', count(*) FROM stg_wms_scan_events
UNION ALL SELECT 'clean', 'dim_outlet', count(*) FROM dim_outlet
UNION ALL SELECT 'clean', 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'clean', 'orders_current', count(*) FROM orders_current
UNION ALL SELECT 'marts', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'marts', 'dim_warehouse', count(*) FROM dim_warehouse
UNION ALL SELECT 'marts', 'dim_carrier', count(*) FROM dim_carrier
UNION ALL SELECT 'marts', 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'marts', 'fact_cold_chain_reading', count(*) FROM fact_cold_chain_reading
UNION ALL SELECT 'marts', 'fact_wms_scan_event', count(*) FROM fact_wms_scan_event
