-- Every raw reading, repeats included, with a true UTC time and a Celsius value.
SELECT
    device_id, telemetry_vendor, firmware_version, vehicle_registration, route_code, warehouse_code, gateway_id,
    try_strptime(reading_ts, '%Y-%m-%dT%H:%M:%SZ') - to_hours(if(firmware_version = '2.1.4', 7, 0)) AS reading_ts_utc,
    ifnull(temp_unit, if(telemetry_vendor = 'COLDEYE', 'F', 'C')) AS temp_unit_resolved,
    temp_value, humidity_pct, door_open_flag, battery_pct, gps_lat, gps_lon, dt AS source_dt, source_path,
    if(temp_unit_resolved = 'F', (temp_value - 32) * 5 / 9, temp_value) AS temp_c
FROM reefer_telemetry
