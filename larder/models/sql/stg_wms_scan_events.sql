-- Scans with a typed site-local time.
SELECT
    * EXCLUDE (event_ts, dt, source_path),
    try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') AS event_ts_ist,
    event_ts_ist::DATE AS event_date,
    dt AS source_dt,
    source_path
FROM wms_scan_events
