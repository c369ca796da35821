-- Readings that claim a time after the end of their arrival day, per vendor and firmware.
SELECT telemetry_vendor, firmware_version, count(*) AS readings, count(*) FILTER (ahead >= 0) AS ahead_readings,
    max(ahead) FILTER (ahead >= 0) AS max_ahead_seconds,
    count(*) FILTER (ahead >= if(firmware_version = '2.1.4', 7 * 3600, 0)) AS ahead_after_correction
FROM (SELECT *, date_diff('second', (dt + 1)::TIMESTAMP, try_strptime(reading_ts, '%Y-%m-%dT%H:%M:%SZ')) AS ahead
    FROM reefer_telemetry)
WHERE ahead IS NOT NULL
GROUP BY telemetry_vendor, firmware_version
