-- Readings and scans without a site name.
SELECT 'fact_cold_chain_reading' AS table_name, count(*) - count(warehouse_name) AS warehouse_join_misses,
    count(*) AS row_count
FROM fact_cold_chain_reading
UNION ALL SELECT 'fact_wms_scan_event', count(*) - count(warehouse_name), count(*) FROM fact_wms_scan_event
