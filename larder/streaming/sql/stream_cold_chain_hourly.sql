-- Readings, excursions and peak temperature per site and hour.
SELECT warehouse_code, date_trunc('hour', reading_ts_utc) AS hour_start, count(*) AS readings,
    count(*) FILTER (temp_c > 8) AS excursion_readings, count(*) FILTER (temp_c < 2) AS below_band_readings,
    max(temp_c) AS peak_c
FROM stg_reefer_telemetry
WHERE reading_ts_utc IS NOT NULL AND temp_c IS NOT NULL
GROUP BY ALL
