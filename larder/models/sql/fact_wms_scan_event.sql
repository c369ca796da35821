-- Staged scans with their site.
SELECT scan_id, warehouse_code, warehouse_name, region_name, scan.* EXCLUDE (scan_id, warehouse_code)
FROM stg_wms_scan_events AS scan LEFT JOIN warehouse_master USING (warehouse_code)
