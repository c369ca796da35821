-- Staged readings with their site and band flags.
SELECT
    device_id, telemetry_vendor, firmware_version, vehicle_registration, route_code, warehouse_code, warehouse_name,
    region_name, gateway_id, reading_ts_utc, temp_value, temp_unit_resolved, temp_c,
    temp_c > 8 AS above_band,
    temp_c < 2 AS below_band,
    humidity_pct, door_open_flag, battery_pct, gps_lat, gps_lon, source_dt, source_path
FROM stg_reefer_telemetry LEFT JOIN warehouse_master USING (warehouse_code)
